"""Command-line interface: ``python -m airside <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from airside.catalog import discover_queries
from airside.ingest.archive import append_polls, create_archive
from airside.ingest.batches import (
    FLIGHT_KEY,
    LENIENT_RULES,
    OPERATION_KEY,
    STRICT_RULES,
)
from airside.ingest.bronze import create_bronze, export_bronze
from airside.models import build
from airside.models.dictionary import data_dictionary
from airside.models.staging import stg_flights
from airside.plans import elt, maintenance
from airside.quality.model_tests import run_staging_tests
from airside.schemas import (
    BATCHED_RECORDS_SCHEMA,
    BRONZE_SCHEMA,
    REGIONS_SCHEMA,
    REPORTS_SCHEMA,
    RESPONSES_SCHEMA,
)
from airside.session import build_session
from airside.sources.client import FeedOptions
from airside.sources.feed import poll_now
from airside.sources.warehouse import Warehouse
from airside.streaming import live_tables, loads
from airside.streaming.deliveries import read_parquet_stream

# Read the access key from the environment to keep it out of process lists and shell history.
ACCESS_KEY_VARIABLE = "AIRSIDE_ACCESS_KEY"

_LIVE_TABLES = {
    "latest_flights": live_tables.latest_flights,
    "distinct_updates": live_tables.distinct_updates,
    "disruption_alerts": live_tables.disruption_alerts,
    "takeoffs_and_landings": live_tables.takeoffs_and_landings,
    "tracking_sessions": live_tables.tracking_sessions,
    "regional_windows": live_tables.regional_windows,
}


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.schema_prefix)


def _open_warehouse_with_bronze(args: argparse.Namespace) -> Warehouse:
    warehouse = _open_warehouse(args)
    if args.initial:
        create_bronze(
            warehouse, warehouse.spark.read.schema(BRONZE_SCHEMA).parquet(args.initial)
        )
    return warehouse


def _read_records(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return warehouse.spark.read.schema(BATCHED_RECORDS_SCHEMA).parquet(args.records)


def _read_reports(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.reports:
        return warehouse.spark.read.schema(REPORTS_SCHEMA).parquet(args.reports)
    if not warehouse.archive.exists():
        raise SystemExit(
            "The warehouse has no archive yet. Run 'archive', or pass --reports."
        )
    return warehouse.archive.read()


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def run(args: argparse.Namespace) -> None:
    """Load saved responses, rebuild and test the models, and save the run marker."""
    warehouse = _open_warehouse(args)
    reader = warehouse.spark.read
    initial = (
        reader.schema(BRONZE_SCHEMA).parquet(args.initial) if args.initial else None
    )
    responses = reader.schema(RESPONSES_SCHEMA).parquet(args.responses)
    elt.run(responses, warehouse, initial, rules=args.rules)


def resume(args: argparse.Namespace) -> None:
    """Load only the saved responses that came after the run marker."""
    warehouse = _open_warehouse(args)
    responses = warehouse.spark.read.schema(RESPONSES_SCHEMA).parquet(args.responses)
    elt.resume(responses, warehouse, args.rules)


def poll(args: argparse.Namespace) -> int:
    """Poll the API once and run the full pipeline on the response; exit 1 if the request fails."""
    if not (access_key := os.environ.get(ACCESS_KEY_VARIABLE)):
        raise SystemExit(f"Set {ACCESS_KEY_VARIABLE} to the service's access key.")
    try:
        options = FeedOptions(args.endpoint, access_key, args.limit, args.timeout)
    except ValueError as error:
        raise SystemExit(str(error)) from error
    warehouse = _open_warehouse(args)
    responses = elt.land_responses(poll_now(warehouse.spark), warehouse, options)
    elt.run(responses, warehouse, rules=args.rules)
    return int(responses.where("http_status = 200").isEmpty())


def stream(args: argparse.Namespace) -> None:
    """Stream response files into bronze and, unless --bronze-only is set, refresh the marts."""
    warehouse = _open_warehouse(args)
    start_stream = loads.start_ingest if args.bronze_only else loads.start_elt
    responses = read_parquet_stream(warehouse.spark, args.responses, RESPONSES_SCHEMA)
    start_stream(responses, warehouse, args.every).awaitTermination()


def live(args: argparse.Namespace) -> None:
    """Stream report files into a table in the live layer."""
    if (args.table == "regional_windows") != bool(args.regions):
        raise SystemExit("--regions is needed for regional_windows, and only there.")
    warehouse = _open_warehouse(args)
    inputs = [read_parquet_stream(warehouse.spark, args.reports, REPORTS_SCHEMA)]
    if args.regions:
        inputs.append(warehouse.spark.read.schema(REGIONS_SCHEMA).parquet(args.regions))
    _LIVE_TABLES[args.table](*inputs).start(warehouse, args.every).awaitTermination()


def upsert(args: argparse.Namespace) -> None:
    """Upsert batches of decoded records into bronze and print the number of rows inserted."""
    warehouse = _open_warehouse_with_bronze(args)
    result = maintenance.upsert_records(
        warehouse, _read_records(warehouse, args), args.key, args.rules
    )
    print(result.row_count)


def archive(args: argparse.Namespace) -> None:
    """Append all records from new polls to the archive and print the number of rows appended."""
    warehouse = _open_warehouse(args)
    reader = warehouse.spark.read
    if args.initial:
        create_archive(warehouse, reader.schema(REPORTS_SCHEMA).parquet(args.initial))
    print(
        append_polls(warehouse, reader.schema(RESPONSES_SCHEMA).parquet(args.responses))
    )


def backfill(args: argparse.Namespace) -> None:
    """Backfill missing bronze flights from the archive and print the number of rows inserted."""
    warehouse = _open_warehouse_with_bronze(args)
    print(
        maintenance.backfill_bronze(warehouse, _read_reports(warehouse, args)).row_count
    )


def fill(args: argparse.Namespace) -> None:
    """Populate aircraft_icao in bronze from each row's raw JSON."""
    maintenance.fill_aircraft_codes(_open_warehouse(args))


def merge(args: argparse.Namespace) -> None:
    """Merge the flights that were loaded since the last merge into the fact table."""
    maintenance.merge_fact(_open_warehouse(args))


def snapshot(args: argparse.Namespace) -> None:
    """Add a new version for each flight that has changed since the last snapshot."""
    maintenance.take_snapshot(_open_warehouse(args))


def history(args: argparse.Namespace) -> None:
    """Rebuild each leg's status history from the archive."""
    warehouse = _open_warehouse(args)
    maintenance.rebuild_status_history(warehouse, _read_reports(warehouse, args))


def legs(args: argparse.Namespace) -> None:
    """Rebuild the leg facts from the archive for the given dates, or all dates by default."""
    warehouse = _open_warehouse(args)
    maintenance.refresh_legs(warehouse, _read_reports(warehouse, args), args.dates)


def maintain(args: argparse.Namespace) -> None:
    """Run backfill, fill, upsert, merge, snapshot and legs, then summarize each flight."""
    warehouse = _open_warehouse_with_bronze(args)
    inputs = _read_records(warehouse, args), _read_reports(warehouse, args)
    _write_or_show(maintenance.maintain(warehouse, *inputs), args)


def dictionary(args: argparse.Namespace) -> None:
    """List the bronze and model columns with their types, descriptions and null counts."""
    warehouse = _open_warehouse(args)
    build.publish_warehouse(warehouse)
    _write_or_show(data_dictionary(warehouse), args)


def build_models(args: argparse.Namespace) -> None:
    """Build all models, or the selected ones, from the bronze table."""
    warehouse = _open_warehouse(args)
    build.build_models(warehouse, args.select)
    build.describe_models(warehouse, args.select).show()


def check(args: argparse.Namespace) -> int:
    """Run the five data tests on staging. With --strict, exit 1 if any fail."""
    warehouse = _open_warehouse(args)
    source = build.BronzeSource.of_warehouse(warehouse)
    report = run_staging_tests(warehouse, stg_flights(source.rows))
    report.show(truncate=False)
    return int(args.strict and not report.where("NOT passed").isEmpty())


def sql(args: argparse.Namespace) -> None:
    """Answer SQL on bronze.flights, staging.stg_flights and the tables in marts, live and runs."""
    warehouse = _open_warehouse(args)
    build.publish_warehouse(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def export(args: argparse.Namespace) -> None:
    """Export bronze as Parquet under a timestamped name and print the path."""
    print(
        export_bronze(
            build.BronzeSource.of_warehouse(_open_warehouse(args)).rows, args.folder
        )
    )


def compact(args: argparse.Namespace) -> None:
    """Compact a table into a single folder to speed up reads."""
    warehouse = _open_warehouse(args)
    warehouse.table(args.layer, args.table).compact()
    build.publish_warehouse(warehouse)


def obsolete(args: argparse.Namespace) -> None:
    """Print the folders no longer referenced by any table or view. Nothing is deleted."""
    warehouse = _open_warehouse(args)
    build.publish_warehouse(warehouse)
    for folder in warehouse.obsolete_folders():
        print(folder)


def query(args: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    _write_or_show(discover_queries()[args.name](build_session(), args.data), args)


def list_queries(args: argparse.Namespace) -> None:
    """List the named queries with a one-line description of each."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def _resolve_path(path: str) -> str:
    """Make a local path absolute, because views and streaming checkpoints persist paths."""
    return path if ":/" in path else os.path.abspath(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airside")
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[argparse.Namespace], int | None],
        warehouse: bool = True,
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        cmd.set_defaults(handler=handler)
        if warehouse:
            cmd.add_argument("--warehouse", required=True, type=_resolve_path)
            cmd.add_argument(
                "--schema-prefix", default="", help="put before catalog schemas"
            )
        return cmd

    run_cmd = add_command("run", run)
    resume_cmd = add_command("resume", resume)
    poll_cmd = add_command("poll", poll)
    poll_cmd.add_argument("--endpoint", required=True)
    poll_cmd.add_argument("--limit", type=int, default=FeedOptions.limit)
    poll_cmd.add_argument(
        "--timeout", type=float, default=FeedOptions.timeout, help="in seconds"
    )
    stream_cmd = add_command("stream", stream)
    live_cmd = add_command("live", live)
    stream_cmd.add_argument("--bronze-only", action="store_true")
    live_cmd.add_argument("table", choices=_LIVE_TABLES)
    live_cmd.add_argument("--reports", required=True, type=_resolve_path)
    live_cmd.add_argument("--regions", type=_resolve_path)
    upsert_cmd = add_command("upsert", upsert)
    maintain_cmd = add_command("maintain", maintain)
    upsert_cmd.add_argument(
        "--by-operation",
        dest="key",
        action="store_const",
        const=OPERATION_KEY,
        default=FLIGHT_KEY,
        help="replace only rows with the same flight and scheduled times",
    )
    archive_cmd = add_command("archive", archive)
    backfill_cmd = add_command("backfill", backfill)
    archive_cmd.add_argument(
        "--initial", type=_resolve_path, help="reports for a new archive"
    )
    add_command("fill", fill)
    add_command("merge", merge)
    add_command("snapshot", snapshot)
    history_cmd = add_command("history", history)
    legs_cmd = add_command("legs", legs)
    legs_cmd.add_argument("--dates", nargs="+", type=date.fromisoformat)
    dictionary_cmd = add_command("dictionary", dictionary)
    add_command("build", build_models).add_argument(
        "--select", nargs="+", choices=build.MODELS, default=build.MODELS
    )
    add_command("test", check).add_argument("--strict", action="store_true")
    add_command("export", export).add_argument("folder", type=_resolve_path)
    compact_cmd = add_command("compact", compact)
    compact_cmd.add_argument("layer")
    compact_cmd.add_argument("table")
    add_command("obsolete", obsolete)
    sql_cmd = add_command("sql", sql)
    query_cmd = add_command("query", query, warehouse=False)
    sql_cmd.add_argument("statement")
    query_cmd.add_argument("name", choices=discover_queries(), metavar="name")
    query_cmd.add_argument("--data", required=True, type=_resolve_path)
    add_command("list", list_queries, warehouse=False)

    for cmd in (run_cmd, resume_cmd, stream_cmd, archive_cmd):
        cmd.add_argument("--responses", required=True, type=_resolve_path)
    for cmd in (upsert_cmd, maintain_cmd):
        cmd.add_argument("--records", required=True, type=_resolve_path)
    for cmd in (backfill_cmd, history_cmd, legs_cmd, maintain_cmd):
        cmd.add_argument(
            "--reports", type=_resolve_path, help="in place of the warehouse's archive"
        )
    for cmd in (run_cmd, upsert_cmd, backfill_cmd, maintain_cmd):
        cmd.add_argument(
            "--initial", type=_resolve_path, help="bronze rows for a new warehouse"
        )
    for cmd in (run_cmd, resume_cmd, poll_cmd, upsert_cmd):
        cmd.add_argument(
            "--lenient",
            dest="rules",
            action="store_const",
            const=LENIENT_RULES,
            default=STRICT_RULES,
            help="store bad values as null and keep flights that have only an ICAO code",
        )
    for cmd in (stream_cmd, live_cmd):
        cmd.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    for cmd in (sql_cmd, query_cmd, maintain_cmd, dictionary_cmd):
        cmd.add_argument(
            "--output", type=_resolve_path, help="write all rows to this new folder"
        )
        cmd.add_argument("--show", type=int, default=20, help="rows to print otherwise")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airside").setLevel(args.log_level)
    try:
        return args.handler(args) or 0
    except (FileNotFoundError, build.BuildError) as error:
        raise SystemExit(str(error)) from error
