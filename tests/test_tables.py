"""Tests for table storage and scratch space."""

from __future__ import annotations

import random
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from airside.sources import files
from airside.sources.scratch import scratch_space, get_checkpoint_folder
from airside.sources.tables import Table
from tests.compare import collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), merge_width=3)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, "k string, v int").coalesce(1)


def test_read_unwritten_table_requires_schema(spark, table, frame):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert Table(spark, table.path, frame(("a", 1)).schema).read().collect() == []


def test_mixed_writes_match_in_memory_model(spark, table, frame):
    rng, expected = random.Random(4), []
    for key in [["k"]] * 12 + [["k", "v"], [], [], [], [], [], ["k"], None, ["k"]]:
        rows = [
            (rng.choice(["a", "b", "c", "", None]), rng.randrange(3)) for _ in range(3)
        ]
        if key is None:
            table.overwrite(frame(*rows))
            expected = rows
        elif key:
            table.upsert(frame(*rows), key)
            upserted_keys = {row[: len(key)] for row in rows}
            expected = [
                row for row in expected if row[: len(key)] not in upserted_keys
            ] + rows
        else:
            table.append(frame(*rows))
            expected = expected + rows
        assert collect_sorted_rows(table.read()) == sorted(expected, key=repr)
    assert collect_sorted_rows(spark.sql(table.select_statement())) == sorted(
        expected, key=repr
    )


def test_upsert_writes_only_incoming_rows(spark, table, frame):
    table.overwrite(frame(("a", 1), ("b", 2)))
    table.upsert(frame(("b", 3)), ["k"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{table.path}/00000002-upsert-by-k"), "k", "v"
    ) == [("b", 3)]


def test_upsert_can_delete_and_reinsert_keys(spark, table, frame):
    table.overwrite(frame(("a", 1), ("b", 2), (None, 3), ("c", 4)))
    written_df = table.upsert(
        frame(("b", 5)), ["k"], remove=frame(("a", 0), ("b", 0), (None, 0))
    )
    assert (collect_sorted_rows(written_df), collect_sorted_rows(table.read())) == (
        [("b", 5)],
        [("b", 5), ("c", 4)],
    )
    table.upsert(frame(("a", 6)), ["k"], remove=frame(("b", 0)))
    assert collect_sorted_rows(spark.sql(table.select_statement())) == [
        ("a", 6),
        ("c", 4),
    ]


def test_folder_merge_preserves_deletes_and_progress(table, frame):
    table.overwrite(frame(("a", 1), ("b", 2), ("c", 3)))
    table.upsert(frame(("b", 4)), ["k"], 1, remove=frame(("a", 0)))
    version = table.version()
    for value in (5, 6, 7):
        table.upsert(frame(("d", value)), ["k"])
    assert len(table.obsolete_folders()) == 3 and table.progress() == 1
    assert collect_sorted_rows(table.read()) == [("b", 4), ("c", 3), ("d", 7)]
    assert collect_sorted_rows(table.changed_since(version, ["k"])) == [
        ("b", 4),
        ("d", 7),
    ]
    assert collect_sorted_rows(table.changed_since(table.version(), ["k"])) == []
    assert collect_sorted_rows(
        table.changed_since(version, ["v"])
    ) == collect_sorted_rows(table.read())


@pytest.mark.parametrize("mode", ["append", "upsert"])
def test_small_writes_are_compacted_without_rewriting_base_files(
    spark, tmp_path, monkeypatch, mode
):
    table = Table(spark, str(tmp_path), spark.range(0).schema)
    base_files = table.overwrite(spark.range(-50, 0)).inputFiles()
    write = table.append if mode == "append" else partial(table.upsert, key=["id"])
    for row_id in range(200):
        write(spark.range(row_id, row_id + 1, numPartitions=1))

    completion_checks = []
    is_complete = files.is_complete
    monkeypatch.setattr(
        files,
        "is_complete",
        lambda *args: completion_checks.append(args) or is_complete(*args),
    )
    stored_df = table.read()
    assert len(completion_checks) <= 12 and set(base_files) <= set(
        stored_df.inputFiles()
    )
    assert sorted(row.id for row in stored_df.collect()) == list(range(-50, 200))


def test_upsert_resolves_columns_by_name(spark, table, frame):
    table.overwrite(frame(("a", 1), ("b", 2)))
    table.upsert(frame(("b", 3)).select("v", "k"), ["k"])
    assert collect_sorted_rows(spark.sql(table.select_statement())) == [
        ("a", 1),
        ("b", 3),
    ]
    with pytest.raises(AnalysisException):
        table.upsert(frame(("b", 4)).drop("v"), ["k"])


def test_failed_write_preserves_committed_rows(table, frame):
    table.overwrite(frame(("a", 1)), progress=0)
    failing_df = frame(("a", 2)).withColumn(
        "v", F.raise_error(F.lit("stopped")).cast("int")
    )
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(failing_df, progress=1)
    # Simulate a crashed writer, which leaves data files but no _SUCCESS marker.
    table.overwrite(frame(("a", 3)), progress=1)
    next(Path(table.path).glob("*-at-1/_SUCCESS")).unlink()

    assert (collect_sorted_rows(table.read()), table.progress()) == ([("a", 1)], 0)
    table.upsert(frame(("b", 4)), ["k"], progress=1)
    assert (collect_sorted_rows(table.read()), table.progress()) == (
        [("a", 1), ("b", 4)],
        1,
    )


def test_compaction_preserves_snapshots_and_reports_obsolete_folders(table, frame):
    table.overwrite(frame(("a", 1)))
    snapshot_df = table.read()
    table.upsert(frame(("a", 2)), ["k"], progress=7)
    assert table.obsolete_folders() == []
    table.compact()
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert (len(table.obsolete_folders()), table.progress()) == (2, 7)


def test_scratch_space_uses_checkpoint_folder_and_deletes_only_its_own_files(
    spark, frame
):
    checkpoint_folder = Path(urlsplit(get_checkpoint_folder(spark)).path)
    with scratch_space(spark) as scratch:
        scratch_file = Path(
            urlsplit(scratch.keep(frame(("a", 1))).inputFiles()[0]).path
        )
        assert scratch_file.is_relative_to(checkpoint_folder) and scratch_file.exists()
    assert checkpoint_folder.exists() and not scratch_file.exists()


def make_fake_session(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_configured_checkpoint_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_session(master))


def test_local_mode_uses_default_checkpoint_folder_without_modifying_session():
    assert get_checkpoint_folder(
        make_fake_session("local[2]")
    ) == get_checkpoint_folder(make_fake_session("local"))
