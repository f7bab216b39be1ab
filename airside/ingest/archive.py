"""Append-only archive of every polled record, without key assignment, rejection or upserts.

Bronze holds only the current state of each flight. The history, trend and model jobs need all
reports, so they read from the archive.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.ingest.incoming import flatten_responses
from airside.operators.keyed import first_per_key
from airside.operators.ordered import order_groups, sum_before
from airside.sources.scratch import scratch_space
from airside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def create_archive(warehouse: Warehouse, initial_reports: DataFrame) -> None:
    """Seed the archive with deduplicated reports. Do nothing if it already exists."""
    if not warehouse.archive.exists():
        deduplicated = first_per_key(initial_reports, ["report_id"], ["report_id"])
        warehouse.archive.overwrite(
            deduplicated.withColumn("position", F.lit(None).cast("int"))
        )


def append_polls(warehouse: Warehouse, responses: DataFrame) -> int:
    """Append all records from polls not yet archived and return the number of rows appended.

    Values that cannot be converted become null. Rows are appended in a single write, so an
    interrupted or repeated run neither loses nor duplicates a poll. Report ids increase by poll and
    position, with gaps: each poll reserves one id per byte of its body, so id ranges can be
    assigned without parsing the records.
    """
    archive = warehouse.archive
    existing = archive.read()
    ok_responses = responses.where("http_status = 200 AND body IS NOT NULL")
    archived_poll_ids = existing.selectExpr("batch_id AS poll_id").distinct()
    with scratch_space(warehouse.spark) as scratch:
        poll_sizes = ok_responses.groupBy("poll_id").agg(
            F.max(F.octet_length("body")).alias("reserved")
        )
        new_polls = scratch.keep(
            poll_sizes.join(archived_poll_ids, "poll_id", "left_anti")
        )
        if not (id_count := new_polls.agg(F.sum("reserved")).first()[0]):
            return 0
        start_ids = scratch.keep(
            _assign_start_ids(new_polls, _find_free_id_range_start(existing, id_count))
        )
        polls = first_per_key(
            ok_responses.join(start_ids, "poll_id"), ["poll_id"], ["poll_id"]
        )
        reports = (
            flatten_responses(polls)
            .where("record_seq IS NOT NULL")
            .selectExpr(
                "*", "first_id + record_seq AS report_id", "record_seq AS position"
            )
        )
        appended_count = archive.append(reports).count()
    log.info("Appended %d reports to the archive", appended_count)
    return appended_count


def _assign_start_ids(polls: DataFrame, start_id: int) -> DataFrame:
    """Return each poll's first id, allocating consecutive ``reserved`` ranges from ``start_id``."""
    ordered_polls = order_groups(
        polls.withColumn("start", F.lit(start_id)), ["start"], ["poll_id"]
    )
    with_offsets = ordered_polls.scan(earlier=sum_before("reserved")).rows
    return with_offsets.selectExpr("poll_id", "start + earlier AS first_id")


def _find_free_id_range_start(existing: DataFrame, id_count: int) -> int:
    """Return the first of ``id_count`` unused ids, after the max id unless that overflows int64."""
    max_id = existing.agg(F.max("report_id")).first()[0] or 0
    if max_id + id_count < 2**63:
        return max_id + 1
    block_bits = id_count.bit_length()
    used_blocks = existing.select(
        F.shiftright("report_id", block_bits).alias("block")
    ).distinct()
    free_blocks = used_blocks.selectExpr("block - 1 AS block").subtract(used_blocks)
    return free_blocks.agg(F.max("block")).first()[0] << block_bits
