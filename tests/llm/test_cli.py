"""Tests for the corpus CLI, run in the shared Spark session. Texts and corruption are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from airside.llm import cli
from tests.compare import collect_sorted_rows
from tests.llm.corpus import table

RECORD = b"WARC/1.1\r\nWARC-Record-ID: <1>\r\nContent-Length: 5\r\n\r\nsound\r\n\r\n"


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_job_writes_output_and_refuses_to_overwrite(spark, command, tmp_path):
    table(spark, [(1, "a"), (2, "A"), (3, "b")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = ("exact_copies", "--data", tmp_path, "--output", tmp_path / "copies")
    assert command(*args) == 0
    with pytest.raises(AnalysisException, match="already exists"):
        command(*args)
    output_df = spark.read.parquet(str(tmp_path / "copies"))
    assert collect_sorted_rows(output_df, "doc_id", "keep_id") == [
        (1, 2),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize(
    ("block", "exit_code", "printed"),
    [(b"sound", 0, "intact: 3\n"), (b"wound", 1, "altered: 1\nintact: 2\n")],
)
def test_audit_fails_on_corruption(
    command, tmp_path, capsys, block, exit_code, printed
):
    replica_args = []
    for name, content in zip("abc", [RECORD, RECORD, RECORD.replace(b"sound", block)]):
        (tmp_path / name).mkdir()
        (tmp_path / name / "crawl.warc").write_bytes(content)
        replica_args += ["--replica", name, tmp_path / name]
    assert command("audit", *replica_args, "--output", tmp_path / "report") == exit_code
    assert capsys.readouterr().out == printed


@pytest.mark.parametrize("names", ["a", "aab"])
def test_audit_requires_multiple_uniquely_named_replicas(command, tmp_path, names):
    replica_args = [arg for name in names for arg in ("--replica", name, tmp_path)]
    with pytest.raises(SystemExit, match="two or more"):
        command("audit", *replica_args, "--output", tmp_path / "report")
