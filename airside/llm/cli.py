"""The command line of the corpus operators: ``python -m airside.llm <command>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from airside.llm import fixity, queries
from airside.session import build_session

_JOBS = (
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.without_template_lines,
    queries.benchmark_leaks,
    queries.personal_data_spans,
    queries.quality_scores,
    queries.section_token_counts,
    queries.piece_segmentations,
)


def _run_job(args: argparse.Namespace) -> int:
    args.job(build_session(), args.data).write.parquet(args.output)
    return 0


def _audit(args: argparse.Namespace) -> int:
    """Compare replicas of WARC files. The exit code is 1 unless all of them are intact."""
    folders = dict(args.replica)
    if len(folders) < max(2, len(args.replica)):
        raise SystemExit("Give two or more replicas, each with a name of its own.")
    report = fixity.audit_folders(build_session(), folders)
    report.write.parquet(args.output)
    counts = dict(report.groupBy("status").count().collect())
    for status, count in sorted(counts.items()):
        print(f"{status}: {count}")
    return int(set(counts) != {"intact"})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m airside.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        name: str, purpose: str | None, **defaults: object
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=purpose, description=purpose)
        added.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        added.set_defaults(**defaults)
        return added

    for job in _JOBS:
        running = command(job.__name__, job.__doc__, handler=_run_job, job=job)
        running.add_argument(
            "--data", required=True, help="the folder with documents.parquet"
        )
    command("audit", _audit.__doc__, handler=_audit).add_argument(
        "--replica", required=True, action="append", nargs=2, metavar=("NAME", "FOLDER")
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    return args.handler(args)
