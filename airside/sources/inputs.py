"""Readers for the input tables in a data directory, using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airside import schemas
from airside.sources.warehouse import Warehouse

INPUT_SCHEMAS = {
    "api_responses": schemas.RESPONSES_SCHEMA,
    "flight_records": schemas.BATCHED_RECORDS_SCHEMA,
    "bronze_flights": schemas.BRONZE_SCHEMA,
    "flight_reports": schemas.REPORTS_SCHEMA,
    "run_markers": schemas.MARKERS_SCHEMA,
    "region_airports": schemas.REGIONS_SCHEMA,
}


@dataclass(frozen=True)
class InputTables:
    """Input tables under ``folder``, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    @property
    def responses(self) -> DataFrame:
        """Saved API responses. Rows with the same ``poll_id`` are duplicates."""
        return self.read("api_responses")

    @property
    def records(self) -> DataFrame:
        """Parsed records before flattening. Rows with the same ``record_seq`` are duplicates."""
        return self.read("flight_records")

    @property
    def bronze(self) -> DataFrame:
        """The existing bronze table from previous runs."""
        return self.read("bronze_flights")

    @property
    def reports(self) -> DataFrame:
        """Append-only archive of flattened records. Rows sharing a ``report_id`` are duplicates.

        If ``folder`` is a warehouse with its own archive, that archive is read instead.
        """
        archive = Warehouse(self.spark, self.folder).archive
        return (
            archive.read().drop("position")
            if archive.exists()
            else self.read("flight_reports")
        )

    @property
    def markers(self) -> DataFrame:
        """The run marker (high-water mark) saved as a string by each previous run."""
        return self.read("run_markers")

    @property
    def regions(self) -> DataFrame:
        """Manually maintained lookup table of airports by region and country."""
        return self.read("region_airports")
