"""Tests for the feed client. They make no network calls and use a dummy access key."""

from __future__ import annotations

import io
import json
from urllib import error, response as url_response

import pytest

from airside.ingest.queries import fetch_flight_feed, ingest_saved_responses
from airside.ingest.responses import fetch_polls
from airside.plans.queries import fetch_live_feed
from airside.sources import client
from airside.sources.client import FeedOptions, send_request, from_recording, over_http
from airside.sources.feed import poll_now, request_polls
from airside.sources.inputs import InputTables
from tests.builders import write_data_folder, record, make_response
from tests.compare import collect_sorted_rows

ACCESS_KEY = "made-up key/1234"
OPTIONS = FeedOptions("https://feed.invalid/v1/", ACCESS_KEY, limit=2)


def test_request_uses_access_key_limit_and_timeout(monkeypatch):
    calls = []

    def urlopen(url, timeout):
        calls.append((url, timeout))
        return url_response.addinfourl(io.BytesIO('{"é": 1}'.encode()), {}, url, 200)

    monkeypatch.setattr(client.request, "urlopen", urlopen)
    assert send_request({}, OPTIONS, over_http) == (200, '{"é": 1}')
    assert calls == [
        ("https://feed.invalid/v1/flights?access_key=made-up+key%2F1234&limit=2", 30)
    ]


def test_http_error_preserves_status_and_redacts_access_key(monkeypatch):
    def urlopen(url, timeout):
        raise error.HTTPError(
            url, 401, "no", {}, io.BytesIO(f"{ACCESS_KEY} in {url}".encode())
        )

    monkeypatch.setattr(client.request, "urlopen", urlopen)
    status, body = send_request({}, OPTIONS, over_http)
    assert status == 401 and "made-up" not in body and "made-up" not in repr(OPTIONS)


@pytest.mark.parametrize(
    "failure", [TimeoutError(), error.URLError(ACCESS_KEY), ConnectionResetError()]
)
def test_network_failure_returns_null_status(monkeypatch, failure):
    def urlopen(url, timeout):
        raise failure

    monkeypatch.setattr(client.request, "urlopen", urlopen)
    assert send_request({}, OPTIONS, over_http) == (None, None)


@pytest.mark.parametrize(
    "endpoint", ["", "file:///etc", "https://feed.invalid/?access_key=x"]
)
def test_endpoint_must_be_http_url_without_query_string(endpoint):
    with pytest.raises(ValueError):
        FeedOptions(endpoint)


def test_fetch_limits_records_and_reports_each_failure(spark, tmp_path, caplog):
    responses = [
        make_response(1, None, record("A1", extra=[1]), record("A2")),
        make_response(1, None, record("A1", extra=[1]), record("A2")),
        make_response(2, record("B1"), status=429),
        make_response(3, record("C1"), status=None),
        make_response(4, body="<html>"),
        make_response(5, body='{"data": 7}'),
    ]
    polls_df = InputTables(
        spark, write_data_folder(tmp_path, api_responses=responses)
    ).responses
    result = fetch_polls(polls_df, OPTIONS, from_recording)

    ((poll_id, position, record_json),) = collect_sorted_rows(
        result.records, "poll_id", "position", "record_json"
    )
    assert (poll_id, position, json.loads(record_json)) == (
        1,
        1,
        record("A1", extra=[1]),
    )
    assert collect_sorted_rows(
        result.failures, "poll_id", "http_status", "failure"
    ) == [
        (2, 429, "http_error"),
        (3, None, "http_error"),
        (4, 200, "bad_body"),
    ]
    assert "status 429" in caplog.text and ACCESS_KEY not in caplog.text


def test_query_plan_does_not_expose_access_key(spark, capsys):
    request_polls(poll_now(spark), OPTIONS).explain(extended=True)
    assert "made-up" not in capsys.readouterr().out


def test_short_access_key_is_rejected_and_redaction_preserves_valid_json():
    with pytest.raises(ValueError, match="at least 16"):
        FeedOptions(OPTIONS.endpoint, "1234")
    body = json.dumps(
        {"data": [{"flight": {"number": 1234}}], "request": OPTIONS.url()}
    )
    _, redacted_body = send_request(
        {"http_status": 200, "body": body}, OPTIONS, from_recording
    )
    assert (
        json.loads(redacted_body)["data"] == json.loads(body)["data"]
        and "made-up" not in redacted_body
    )


def test_response_exceeding_limit_is_loaded_without_truncation(
    spark, tmp_path, trial_warehouse
):
    responses = [
        make_response(1, *(record(f"A{n}") for n in range(130))),
        make_response(2, status=429),
    ]
    data_dir = write_data_folder(tmp_path / "data", api_responses=responses)
    columns = ("poll_id", "position", "flight_id", "raw_json")

    polled_rows = collect_sorted_rows(fetch_live_feed(spark, data_dir), *columns)
    load_log_df = trial_warehouse.table("runs", "load_log").read()
    assert collect_sorted_rows(load_log_df, "records_fetched", "rows_ingested") == [
        (0, 0),
        (130, 130),
    ]
    assert len(polled_rows) == 130 and polled_rows == collect_sorted_rows(
        ingest_saved_responses(spark, data_dir), *columns
    )

    assert fetch_flight_feed(spark, data_dir).count() == 100
    failed_requests_df = trial_warehouse.table("runs", "failed_requests").read()
    assert collect_sorted_rows(
        failed_requests_df, "poll_id", "http_status", "failure"
    ) == [(2, 429, "http_error")]
