"""HTTP client for the flight feed, run on executors.

This module is pickled by value for executors, so it imports nothing else from the package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Any
from urllib import error, parse, request

import pyarrow as pa

# A transport takes a URL, a timeout in seconds and the poll row, and returns (status, body).
Transport = Callable[[str, float, Mapping[str, Any]], tuple[int, str | None]]

_REDACTED_KEY = "[access key]"
# A shorter key could appear in a valid response by chance, and redacting it would corrupt the data.
_MIN_KEY_LENGTH = 16
# Response bodies can be hundreds of kilobytes, so limit how many are held in memory at once.
_POLLS_PER_BATCH = 200


@dataclass(frozen=True)
class FeedOptions:
    """Feed request options. ``limit`` caps the records requested; ``timeout`` is in seconds."""

    endpoint: str
    access_key: str = field(default="", repr=False)
    limit: int = 100
    timeout: float = 30.0

    def __post_init__(self) -> None:
        parsed_url = parse.urlsplit(self.endpoint)
        if (
            parsed_url.scheme not in ("http", "https")
            or not parsed_url.netloc
            or parsed_url.query
        ):
            raise ValueError(
                "The endpoint must be an http(s) address without a query string."
            )
        if self.limit < 1 or self.timeout <= 0:
            raise ValueError("The record limit and the timeout must be positive.")
        if 0 < len(self.access_key) < _MIN_KEY_LENGTH:
            raise ValueError(
                f"An access key must have at least {_MIN_KEY_LENGTH} characters."
            )

    def url(self) -> str:
        """Build the request URL. It contains the access key and must not be logged."""
        query = parse.urlencode({"access_key": self.access_key, "limit": self.limit})
        return f"{self.endpoint.rstrip('/')}/flights?{query}"

    def hide_key(self, text: str | None) -> str | None:
        """Redact the access key, which error pages often echo back."""
        if not text or not self.access_key:
            return text
        for key_variant in (self.access_key, parse.quote_plus(self.access_key)):
            text = text.replace(key_variant, _REDACTED_KEY)
        return text


def over_http(
    url: str, timeout: float, poll: Mapping[str, Any]
) -> tuple[int, str | None]:
    """Send a request to the live API. TLS certificates are verified."""
    try:
        response = request.urlopen(url, timeout=timeout)
    except error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def from_recording(
    url: str, timeout: float, poll: Mapping[str, Any]
) -> tuple[int, str | None]:
    """Replay the response saved in the poll row, so the pipeline can run offline."""
    if poll["http_status"] is None:
        raise TimeoutError
    return poll["http_status"], poll["body"]


def send_request(
    poll: Mapping[str, Any], options: FeedOptions, transport: Transport
) -> tuple[int | None, str | None]:
    """Send one request. On a transport error, return a null status so other polls continue."""
    try:
        status, body = transport(options.url(), options.timeout, poll)
    except (OSError, HTTPException):
        # Suppress the exception: its message may include the URL and leak the access key.
        return None, None
    return status, options.hide_key(body)


def answer_polls(
    batches: Iterable[pa.RecordBatch], options: FeedOptions, transport: Transport
) -> Iterator[pa.RecordBatch]:
    """Send a request for each poll and yield the responses as Arrow record batches."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _POLLS_PER_BATCH):
            polls = batch.slice(offset, _POLLS_PER_BATCH)
            responses = [
                send_request(poll, options, transport) for poll in polls.to_pylist()
            ]
            yield pa.record_batch(
                {
                    "poll_id": polls["poll_id"],
                    "retrieved_at": polls["retrieved_at"],
                    "http_status": pa.array(
                        [status for status, _ in responses], pa.int32()
                    ),
                    "body": pa.array([body for _, body in responses], pa.string()),
                }
            )
