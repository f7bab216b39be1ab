"""Tests for the fixity audit, using synthetic archives with injected corruption."""

from __future__ import annotations

import gzip
import hashlib
import random
import tracemalloc
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airside.llm import fixity, warc
from airside.sources.scratch import scratch_space
from tests.compare import collect_sorted_rows
from tests.llm.corpus import ordered, random_text

REPLICAS = ["a", "b", "c"]
FINDING_COLUMNS = ("archive", "replica", "status", "offset", "record_id")


def record(number, block=None):
    block = random_text(number, 400).encode() if block is None else block
    header = b"WARC/1.1\r\nWARC-Record-ID: <%d>\r\n" % number
    header += b"Content-Length: %d\r\n\r\n" % len(block)
    return header + block + b"\r\n\r\n"


RECORDS = [record(number) for number in range(600)]
OFFSETS = list(accumulate(map(len, RECORDS), initial=0))
ARCHIVE_BYTES = b"".join(RECORDS)


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def split(content, block_bytes=1 << 20):
    return list(
        warc.split_records(warc.BlockCachedFile(pa.BufferReader(content), block_bytes))
    )


def make_replicas_df(spark, rows):
    df = spark.createDataFrame(rows, "replica string, archive string, content binary")
    return df.withColumns(
        dict.fromkeys(["offset", "digest", "root", "status"], F.lit("extra"))
    )


@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_split_ignores_records_embedded_in_payload(store):
    encoded_records = [
        store(raw) for raw in (record(0, record(7) * 2), record(1, b""), record(2))
    ]
    spans = pairwise(accumulate(map(len, encoded_records), initial=0))
    expected = [(start, end, f"<{n}>") for n, (start, end) in enumerate(spans)]
    assert split(b"".join(encoded_records)) == expected


@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_single_byte_corruption_preserves_record_boundaries(store):
    encoded_records = [store(record(number, b"block")) for number in range(3)]
    spans = list(pairwise(accumulate(map(len, encoded_records), initial=0)))
    for offset in range(spans[-1][1]):
        segments = split(flip_bit(b"".join(encoded_records), offset))
        assert [segment[:2] for segment in segments] == spans


@pytest.mark.parametrize("store", [bytes, gzip.compress])
@pytest.mark.parametrize("block_bytes", [61, 1 << 14])
def test_finds_records_across_block_boundaries(store, block_bytes):
    for padding_size in range((1 << 14) - 12, (1 << 14) + 12):
        chunks = [
            bytes(padding_size),
            store(record(1)),
            store(record(2)),
            store(record(3))[:-1],
        ]
        spans = pairwise(accumulate(map(len, chunks), initial=0))
        expected = [
            (*span, record_id)
            for span, record_id in zip(spans, [None, "<1>", "<2>", None])
        ]
        assert split(b"".join(chunks), block_bytes) == expected


def test_hashes_large_records_with_bounded_memory():
    large_record = record(1, bytes(50 << 20))
    file = warc.BlockCachedFile(pa.BufferReader(large_record * 3))
    tracemalloc.start()
    digests = [file.digest(start, end) for start, end, _ in warc.split_records(file)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        digests == [hashlib.sha256(large_record).hexdigest()] * 3
        and peak_bytes < 32 << 20
    )


def test_audit_locates_each_type_of_corruption(spark):
    corrupt_indices = sorted(random.Random(1).sample(range(0, 600, 2), 5))
    corrupt_archive = b"".join(
        flip_bit(raw, 70) if n in corrupt_indices else raw
        for n, raw in enumerate(RECORDS)
    )
    replica_b = {
        "sound": ARCHIVE_BYTES,
        "rot": corrupt_archive,
        "cut": ARCHIVE_BYTES[: OFFSETS[598]],
        "grown": ARCHIVE_BYTES + record(9),
    }
    rows = [(name, archive, ARCHIVE_BYTES) for name in "ac" for archive in replica_b]
    rows += [("b", archive, content) for archive, content in replica_b.items()]
    rows += [
        ("a", "lost", record(1)),
        ("b", "lost", record(1)),
        ("a", "sound", ARCHIVE_BYTES),
    ]
    rows += [(name, "split", record(n)) for n, name in enumerate(REPLICAS)]
    rows += [
        ("a", None, None),
        ("b", "", b""),
        ("c", None, b""),
        (None, "sound", b"ignored"),
    ]
    report = fixity.audit(make_replicas_df(spark, rows), REPLICAS)

    assert collect_sorted_rows(
        report.where("status != 'intact'"), *FINDING_COLUMNS
    ) == ordered(
        [("rot", "b", "altered", OFFSETS[n], f"<{n}>") for n in corrupt_indices]
        + [("cut", "b", "missing", OFFSETS[n], f"<{n}>") for n in (598, 599)]
        + [
            ("grown", "b", "unexpected", OFFSETS[600], "<9>"),
            ("lost", "c", "missing", 0, "<1>"),
        ]
        + [("split", name, "disputed", 0, f"<{n}>") for n, name in enumerate(REPLICAS)]
    )
    intact_df = report.where("status = 'intact'")
    assert (intact_df.count(), intact_df.select("root").distinct().count()) == (14, 3)
    missing_finding = report.where("archive = 'lost' AND root IS NULL").first()
    assert missing_finding.expected_digest == hashlib.sha256(record(1)).hexdigest()


def test_audit_distinguishes_moved_from_corrupt_records(spark):
    records = [record(number, b"block") for number in (0, 1, 2, 3, 3)]
    size = len(records[0])
    original = b"".join(records)
    replica_b = {
        "byte cut": original[: 2 * size - 6] + original[2 * size - 5 :],
        "record cut": original[:size] + original[2 * size :],
        "record put in": original[: 2 * size]
        + record(9, b"block")
        + original[2 * size :],
    }
    rows = [(name, archive, original) for name in "ac" for archive in replica_b]
    rows += [("b", archive, content) for archive, content in replica_b.items()]
    report = fixity.audit(make_replicas_df(spark, rows), REPLICAS).where(
        "status != 'intact'"
    )

    assert collect_sorted_rows(report.where("status != 'moved'"), *FINDING_COLUMNS) == [
        ("byte cut", "b", "altered", size, "<1>"),
        ("record cut", "b", "missing", size, "<1>"),
        ("record put in", "b", "unexpected", 2 * size, "<9>"),
    ]
    assert collect_sorted_rows(
        report.where("status = 'moved'"), "archive", "offset", "found_at"
    ) == ordered(
        [("byte cut", n * size, n * size - 1) for n in (2, 3, 4)]
        + [("record cut", 2 * size, size), ("record cut", 4 * size, 2 * size)]
        + [("record put in", 2 * size, 3 * size), ("record put in", 3 * size, 5 * size)]
    )


def test_merkle_traversal_returns_only_corrupt_range(spark):
    rows = [
        ("a", "x", ARCHIVE_BYTES),
        ("b", "x", flip_bit(ARCHIVE_BYTES, OFFSETS[500] + 70)),
    ]
    rows += [("a", "y", ARCHIVE_BYTES), ("b", "y", ARCHIVE_BYTES)]
    with scratch_space(spark) as scratch:
        records = scratch.keep(warc.hash_records(make_replicas_df(spark, rows)))
        suspect_df = fixity.find_suspect_records(
            records, fixity.build_merkle_levels(records, scratch), 2
        )
        assert set(collect_sorted_rows(suspect_df, "archive", "offset")) == {
            ("x", offset) for offset in OFFSETS if offset >> 16 == OFFSETS[500] >> 16
        }


def test_reads_replicas_from_directories(spark, tmp_path):
    for name in "ab":
        (archive_dir := tmp_path / f"copy {name}" / "2025").mkdir(parents=True)
        (archive_dir / "crawl.warc.gz").write_bytes(
            gzip.compress(record(1)) + gzip.compress(record(2))
        )
        (archive_dir / "notes.txt").write_text("no archive")
    archives = warc.read_replicas(
        spark, {name: str(tmp_path / f"copy {name}") for name in "ab"}
    )
    assert collect_sorted_rows(
        warc.hash_records(archives), "replica", "archive", "record_id"
    ) == [(name, "2025/crawl.warc.gz", f"<{n}>") for name in "ab" for n in (1, 2)]


def test_audits_directories_without_loading_whole_files(spark, tmp_path):
    replica_dirs = {name: str(tmp_path / f"copie é 100% {name}") for name in REPLICAS}
    for name, content in zip(
        REPLICAS,
        [ARCHIVE_BYTES, flip_bit(ARCHIVE_BYTES, OFFSETS[7] + 70), ARCHIVE_BYTES],
    ):
        (archive_dir := tmp_path / replica_dirs[name] / "week 1").mkdir(parents=True)
        (archive_dir / "large.warc").write_bytes(content)
        (archive_dir / "small.warc.gz").write_bytes(
            gzip.compress(record(1), mtime=0) * (name != "c")
        )
    expected_rows = collect_sorted_rows(
        fixity.audit(warc.read_replicas(spark, replica_dirs), REPLICAS)
    )

    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 1)
    try:
        report = fixity.audit_folders(spark, replica_dirs)
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert collect_sorted_rows(report) == expected_rows
    assert collect_sorted_rows(
        report.where("status != 'intact'"), *FINDING_COLUMNS
    ) == [
        ("week 1/large.warc", "b", "altered", OFFSETS[7], "<7>"),
        ("week 1/small.warc.gz", "c", "missing", 0, "<1>"),
    ]


def test_empty_input_returns_empty_report(spark):
    assert fixity.audit(make_replicas_df(spark, []), REPLICAS).collect() == []
