"""Layered warehouse tables under one root directory, published as Spark catalog views."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airside import descriptions
from airside.schemas import ARCHIVE_SCHEMA, MARKERS_SCHEMA, STORED_BRONZE_SCHEMA
from airside.sources import files
from airside.sources.partitioned import list_obsolete_partitions
from airside.sources.scratch import new_scratch_path
from airside.sources.tables import Table

LAYERS = ("bronze", "staging", "marts", "live", "runs")


def _comment(text: str | None) -> str:
    return "COMMENT '{}'".format(text.replace("'", r"\'")) if text else ""


class Warehouse:
    """Tables stored at ``<root>/<layer>/<name>`` and published as ``<prefix><layer>.<name>``.

    The layers are ``bronze`` (records as ingested), ``staging`` (cleaned), ``marts`` (reporting),
    ``live`` (maintained by streaming jobs) and ``runs`` (logs, test results and run markers).
    """

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schema_prefix = schema_prefix

    @classmethod
    def trial(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory with a unique schema prefix."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"trial_{uuid.uuid4().hex[:12]}_",
        )

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Return the persistent warehouse at ``root``, or a scratch one if no root is given."""
        return cls(spark, root) if root else cls.trial(spark)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str, schema: StructType | None = None) -> Table:
        return Table(self.spark, self.path(layer, name), schema)

    def table_names(self, layer: str) -> list[str]:
        """List the tables in ``layer`` that have at least one committed write."""
        dir_names = files.list_names(self.spark, f"{self.root}/{layer}")
        return sorted(name for name in dir_names if self.table(layer, name).exists())

    def obsolete_folders(self) -> list[str]:
        """List the directories, across all tables, that contain only superseded rows."""
        return [
            directory
            for layer in LAYERS
            for name in sorted(files.list_names(self.spark, f"{self.root}/{layer}"))
            for directory in self.table(layer, name).obsolete_folders()
            + list_obsolete_partitions(self.spark, self.path(layer, name))
        ]

    @property
    def bronze(self) -> Table:
        return self.table("bronze", "flights", STORED_BRONZE_SCHEMA)

    @property
    def archive(self) -> Table:
        return self.table("bronze", "reports", ARCHIVE_SCHEMA)

    @property
    def markers(self) -> Table:
        return self.table("runs", "markers", MARKERS_SCHEMA)

    def catalog_name(self, layer: str, name: str) -> str:
        return f"{self._schema_prefix}{layer}.{name}"

    def publish(
        self, layer: str, name: str, query: str, columns: Sequence[str] | None = None
    ) -> None:
        """Create or replace a catalog view from ``query``.

        With a metastore, the view is visible to other sessions and tools. Bronze and model views
        include their descriptions as comments. Pass ``columns`` to skip resolving the query schema.
        """
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._schema_prefix}{layer} LOCATION {{folder}}",
            folder=f"{self.root}/{layer}",
        )
        view_spec = self.catalog_name(layer, name)
        if description := descriptions.RELATION_DESCRIPTIONS.get((layer, name)):
            column_definitions = (
                f"{column} {_comment(descriptions.COLUMN_DESCRIPTIONS.get(column))}"
                for column in columns or self.spark.sql(query).columns
            )
            view_spec += f" ({', '.join(column_definitions)}) {_comment(description)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_spec} AS {query}")

    def publish_table(
        self, layer: str, name: str, columns: Sequence[str] | None = None
    ) -> None:
        """Publish a table's current snapshot as a catalog view."""
        self.publish(layer, name, self.table(layer, name).select_statement(), columns)

    def published(self, layer: str, name: str) -> DataFrame:
        """Read a published view from the catalog."""
        return self.spark.table(self.catalog_name(layer, name))
