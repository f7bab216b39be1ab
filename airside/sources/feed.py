"""Spark source for the flight feed. Executors send one request per poll."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.times import timestamp_ntz_literal, utc_now
from airside.schemas import RESPONSES_SCHEMA
from airside.sources import client
from airside.sources.client import FeedOptions, Transport

cloudpickle.register_pickle_by_value(client)

# Options for replaying saved responses. The endpoint is a reserved domain and is never contacted.
REPLAY_OPTIONS = FeedOptions("https://feed.invalid/v1")


def poll_now(spark: SparkSession) -> DataFrame:
    """Create a poll for the current time. Its epoch-microsecond id gives later polls precedence."""
    now = utc_now()
    poll_id = (now - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    return spark.range(1, numPartitions=1).select(
        F.lit(poll_id).alias("poll_id"),
        timestamp_ntz_literal(now).alias("retrieved_at"),
    )


def request_polls(
    polls_df: DataFrame, options: FeedOptions, transport: Transport = client.over_http
) -> DataFrame:
    """Fetch one response per distinct ``poll_id``. ``polls_df`` must also have ``retrieved_at``.

    The result is lazy, so every action resends the requests. Write it once and read it back.
    """
    return polls_df.dropDuplicates(["poll_id"]).mapInArrow(
        partial(client.answer_polls, options=options, transport=transport),
        RESPONSES_SCHEMA,
    )
