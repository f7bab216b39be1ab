"""Explode feed responses into one row per record."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from airside.functions.json_text import element_openings, parse_json_object
from airside.schemas import RECORD_SCHEMA
from airside.sources.client import FeedOptions, Transport, over_http
from airside.sources.feed import request_polls
from airside.sources.scratch import materialize

log = logging.getLogger(__name__)

_POLL_COLUMNS = ["poll_id", "retrieved_at", "http_status", "failure"]
_ENVELOPE_SCHEMA = StructType().add("data", ArrayType(StringType()))


def explode_responses(responses: DataFrame, limit: int | None = None) -> DataFrame:
    """Explode each response's ``data`` array, optionally only its first ``limit`` elements.

    ``position`` and ``record_json`` are null for elements that are not JSON objects. A poll with
    no elements yields one such row so it can be logged; its ``failure`` is ``http_error``,
    ``bad_body``, or null for a valid empty response. All columns except ``body`` are preserved.
    """
    poll_columns = [*(name for name in responses.columns if name != "body"), "failure"]
    body = F.col("body")
    is_http_ok = F.expr("http_status <=> 200")
    failure = F.when(~is_http_ok, "http_error").when(F.isnull("envelope"), "bad_body")
    elements = F.arrays_zip("text", "opening")
    if limit is not None:
        elements = F.slice(elements, 1, limit)
    return (
        responses.withColumn(
            "envelope", F.when(is_http_ok, parse_json_object(body, _ENVELOPE_SCHEMA))
        )
        .withColumns({"failure": failure, "text": F.col("envelope.data")})
        .withColumn("opening", element_openings(body, "data", F.col("text")))
        .select(*poll_columns, F.posexplode_outer(elements).alias("index", "element"))
        .selectExpr(
            *poll_columns,
            "if(startswith(element.opening, '{'), index, NULL) AS position",
            "if(startswith(element.opening, '{'), element.text, NULL) AS record_json",
        )
    )


def parse_records(df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Parse all or selected ``record_json`` fields into columns. Mistyped sections become null."""
    schema = StructType(
        [RECORD_SCHEMA[name] for name in fields or RECORD_SCHEMA.fieldNames()]
    )
    parsed = df.withColumn("_record", parse_json_object(F.col("record_json"), schema))
    return parsed.selectExpr(*df.columns, "_record.*")


@dataclass(frozen=True)
class FetchResult:
    """The fetched records, and one row per failed request with its status."""

    records: DataFrame
    failures: DataFrame


def fetch_polls(
    polls: DataFrame, options: FeedOptions, transport: Transport = over_http
) -> FetchResult:
    """Poll the feed once per row of ``polls`` and explode the responses into records.

    Responses are materialized to shared storage first, so later actions or executor loss cannot
    repeat the requests. Failed requests are returned in the result and logged as counts by status.
    """
    exploded = materialize(
        explode_responses(request_polls(polls, options, transport), options.limit)
    )
    failures = exploded.where("failure IS NOT NULL").select(*_POLL_COLUMNS)
    for failure, status, count in (
        failures.groupBy("failure", "http_status").count().collect()
    ):
        log.warning("%d requests failed: %s, status %s", count, failure, status)
    records = exploded.where("position IS NOT NULL").drop("http_status", "failure")
    return FetchResult(records, failures)
