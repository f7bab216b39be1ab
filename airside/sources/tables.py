"""Parquet tables with safe overwrites and upserts.

Plain Parquet cannot be modified while it is being read, and an interrupted overwrite loses the
existing data. Each write therefore goes to a new numbered directory and is committed only once
Spark has written its success marker there:

    00000001-overwrite/
    00000002-upsert-by-flight_id/
    00000003-upsert-by-flight_id-at-17/
    00000004-upsert-by-flight_id-from-2-at-17/

Upserts are merge-on-read: only incoming rows are written, so the cost is independent of table size.
Reads start at the last overwrite and anti-join the keys written since. Consecutive later writes are
merged into one that supersedes them (``from-2``), which limits the number of directories to scan. A
table supports one writer at a time, and this module never deletes files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from airside.sources import files

_WRITE_FOLDER_PATTERN = re.compile(
    r"(\d+)-(overwrite|append|upsert)(?:-by-([\w.]+))?(?:-from-(\d+))?(?:-at-(\d+))?"
)
# Extracts the write number from a row's source file path.
_WRITE_NUMBER_SQL = (
    "int(substring_index(substring_index(_metadata.file_path, '/', -2), '-', 1))"
)
# The last column of an upsert: true for tombstone rows, which only identify a key to delete.
_TOMBSTONE_COLUMN = "_removed"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. Unlike ``createDataFrame``, reading it starts no Python worker."""
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


@dataclass(frozen=True)
class _Write:
    number: int
    mode: str
    key: tuple[str, ...] = ()
    progress: int | None = None
    merged_from: int | None = None

    @classmethod
    def from_name(cls, match: re.Match[str]) -> _Write:
        number, mode, key, merged_from, progress = match.groups()
        return cls(
            int(number),
            mode,
            tuple(key.split(".")) if key else (),
            int(progress) if progress else None,
            int(merged_from) if merged_from else None,
        )

    @property
    def first(self) -> int:
        """The earliest write number that this write covers."""
        return 0 if self.mode == "overwrite" else self.merged_from or self.number

    @property
    def name(self) -> str:
        key_suffix = f"-by-{'.'.join(self.key)}" if self.key else ""
        merge_suffix = f"-from-{self.merged_from}" if self.merged_from else ""
        progress_suffix = "" if self.progress is None else f"-at-{self.progress}"
        return (
            f"{self.number:08d}-{self.mode}{key_suffix}{merge_suffix}{progress_suffix}"
        )


class Table:
    """A versioned Parquet table at ``path``. With a ``schema``, an unwritten table reads as empty.

    Each write method returns the rows it wrote, read back from storage. Its ``progress`` argument
    is a caller-defined number for tracking processed input, such as a micro-batch ID.

    The last ``merge_width`` appends or upserts are merged whenever the result would cover at least
    twice as many writes as the oldest of them. After n writes, a row has been rewritten at most
    log n times and a read scans O(log n) directories. The first directory is only rewritten by
    ``compact``, which also runs automatically when the key changes or an append follows an upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        merge_width: int = 8,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._merge_width = merge_width

    def version(self) -> int:
        """Return the latest committed write number, or 0 if there is none."""
        return max((write.number for write in self._live()), default=0)

    def exists(self) -> bool:
        return self.version() > 0

    def progress(self) -> int | None:
        """Return the latest ``progress`` recorded at or after the last overwrite."""
        return _last_progress(self._live())

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        active_writes = self._live()
        return (
            create_empty_df(self.spark, self._schema)
            if self._schema and not active_writes
            else self._rows(active_writes)
        )

    def changed_since(self, version: int | None, key: Sequence[str]) -> DataFrame:
        """Return all current rows for keys written after ``version``; may include other keys."""
        newer_writes = [
            write for write in self._live() if write.number > (version or 0)
        ]
        if not newer_writes:
            return self.read().limit(0)
        return (
            self._rows(newer_writes)
            if {w.key for w in newer_writes} == {tuple(key)}
            else self.read()
        )

    def select_statement(self) -> str:
        """Return a SQL query for the current rows, suitable for defining a catalog view."""

        def relation_sql(writes: Sequence[_Write]) -> str:
            return (
                f"parquet.`{self.path}/{{{','.join(write.name for write in writes)}}}`"
            )

        base_writes, upserts = self._parts(self._live())
        return _current_rows_sql(base_writes, upserts).format(
            base=relation_sql(base_writes),
            upserts=f"(SELECT *, {_WRITE_NUMBER_SQL} AS _number FROM {relation_sql(upserts)})",
        )

    def overwrite(self, df: DataFrame, progress: int | None = None) -> DataFrame:
        """Overwrite the whole table. ``df`` may be derived from the table itself."""
        return self._write(
            _conform_to_schema(df, self._schema), "overwrite", (), progress
        )

    def append(self, df: DataFrame, progress: int | None = None) -> DataFrame:
        """Append ``df``, keeping all existing rows."""
        return self._write(
            _conform_to_schema(df, self._make_way(())), "append", (), progress
        )

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        progress: int | None = None,
        remove: DataFrame | None = None,
    ) -> DataFrame:
        """Delete all existing rows whose key is in ``df`` or ``remove``, then insert ``df``.

        Keys need not be unique on either side and are compared with null-safe equality.
        """
        df = _conform_to_schema(df, self._make_way(tuple(key))).withColumn(
            _TOMBSTONE_COLUMN, F.lit(False)
        )
        if remove is not None:
            tombstones_df = remove.select(*key, F.lit(True).alias(_TOMBSTONE_COLUMN))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        written_df = self._write(df, "upsert", tuple(key), progress)
        return written_df.where(f"NOT {_TOMBSTONE_COLUMN}").drop(_TOMBSTONE_COLUMN)

    def compact(self) -> None:
        """Rewrite the current rows into a single plain Parquet directory."""
        self.overwrite(self.read(), self.progress())

    def obsolete_folders(self) -> list[str]:
        """List directories unused by the current snapshot, for a retention policy to delete."""
        active_writes = self._live()
        older_writes = [
            write
            for write in self._started()
            if active_writes and write.number < active_writes[-1].number
        ]
        return [
            self._folder(write) for write in older_writes if write not in active_writes
        ]

    def _make_way(self, key: tuple[str, ...]) -> StructType | None:
        """Compact as needed before an append or an upsert by ``key``; return the table schema."""
        active_writes = self._live()
        schema = self._layout(active_writes)
        if any(write.key not in ((), key) for write in active_writes):
            self.compact()
            return schema
        while writes_to_merge := self._run_to_merge(active_writes):
            mode = writes_to_merge[0].mode
            df = self._scan(writes_to_merge, schema)
            if mode == "upsert":
                df = self.spark.sql(_latest_changes_sql(writes_to_merge), upserts=df)
            self._write(
                df,
                mode,
                writes_to_merge[0].key,
                _last_progress(writes_to_merge),
                writes_to_merge[0].first,
            )
            active_writes = self._live()
        return schema

    def _run_to_merge(self, active_writes: Sequence[_Write]) -> Sequence[_Write]:
        """Return the last ``merge_width`` writes if they share a mode and a merge is due."""
        candidates = active_writes[1:][-self._merge_width :]
        if (
            len(candidates) < self._merge_width
            or candidates[0].mode != candidates[-1].mode
        ):
            return []
        write_counts = [write.number - write.first + 1 for write in candidates]
        return candidates if write_counts[0] <= sum(write_counts[1:]) else []

    def _write(
        self,
        df: DataFrame,
        mode: str,
        key: tuple[str, ...],
        progress: int | None,
        merged_from: int | None = None,
    ) -> DataFrame:
        write_number = 1 + max((write.number for write in self._started()), default=0)
        output_path = self._folder(
            _Write(write_number, mode, key, progress, merged_from)
        )
        files.write_with_success_marker(df.write, output_path)
        return self.spark.read.schema(df.schema).parquet(output_path)

    def _rows(self, writes: Sequence[_Write]) -> DataFrame:
        base_writes, upserts = self._parts(writes)
        schema = self._layout(writes)
        if not upserts:
            return self._scan(base_writes, schema)
        return self.spark.sql(
            _current_rows_sql(base_writes, upserts),
            base=self._scan(base_writes, schema) if base_writes else None,
            upserts=self._scan(upserts, schema),
        )

    def _scan(self, writes: Sequence[_Write], schema: StructType) -> DataFrame:
        """Read all rows in ``writes``, including the tombstone flag and ``_number`` for upserts."""
        paths = map(self._folder, writes)
        if writes[0].mode != "upsert":
            return self.spark.read.schema(schema).parquet(*paths)
        upsert_schema = StructType(
            [*schema, StructField(_TOMBSTONE_COLUMN, BooleanType())]
        )
        changes_df = self.spark.read.schema(upsert_schema).parquet(*paths)
        return changes_df.selectExpr("*", f"{_WRITE_NUMBER_SQL} AS _number")

    def _layout(self, writes: Sequence[_Write]) -> StructType | None:
        """Return the declared schema, or infer it from the last write."""
        if self._schema or not writes:
            return self._schema
        return (
            self.spark.read.parquet(self._folder(writes[-1]))
            .drop(_TOMBSTONE_COLUMN)
            .schema
        )

    def _folder(self, write: _Write) -> str:
        return f"{self.path}/{write.name}"

    def _started(self) -> list[_Write]:
        """List all writes, committed or not, oldest first."""
        matches = map(
            _WRITE_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return sorted(
            (_Write.from_name(match) for match in matches if match),
            key=lambda w: w.number,
        )

    def _live(self) -> list[_Write]:
        """List the committed writes that have not been superseded, oldest first.

        Requires one directory listing and skips the commit check for superseded writes.
        """
        active_writes: list[_Write] = []
        for write in reversed(self._started()):
            is_superseded = active_writes and write.number >= active_writes[0].first
            if not is_superseded and files.is_complete(self.spark, self._folder(write)):
                active_writes.insert(0, write)
        return active_writes

    def _parts(self, writes: Sequence[_Write]) -> tuple[list[_Write], list[_Write]]:
        """Split ``writes`` into base writes (overwrites and appends) and subsequent upserts."""
        if not writes:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return [w for w in writes if w.mode != "upsert"], [
            w for w in writes if w.mode == "upsert"
        ]


def _last_progress(writes: Sequence[_Write]) -> int | None:
    return next(
        (write.progress for write in reversed(writes) if write.progress is not None),
        None,
    )


def _conform_to_schema(df: DataFrame, schema: StructType | None) -> DataFrame:
    return df.selectExpr(*schema.fieldNames()).to(schema.toNullable()) if schema else df


def _anti_join_upserts_sql(key: Sequence[str]) -> str:
    """Build a FROM clause suffix that anti-joins against the keys in ``{upserts}``."""
    join_condition = " AND ".join(f"stored.{name} <=> later.{name}" for name in key)
    return f"""
        AS stored LEFT ANTI JOIN (
            SELECT {", ".join(key)}, max(_number) AS _last FROM {{upserts}} GROUP BY ALL
        ) AS later ON {join_condition}"""


def _latest_changes_sql(upserts: Sequence[_Write]) -> str:
    """Build a SQL template selecting each key's latest rows and tombstones from ``{upserts}``."""
    anti_join_clause = (
        f"{_anti_join_upserts_sql(upserts[-1].key)} AND _number < _last"
        if upserts[1:]
        else ""
    )
    return f"SELECT * EXCEPT (_number) FROM {{upserts}} {anti_join_clause}"


def _current_rows_sql(base_writes: Sequence[_Write], upserts: Sequence[_Write]) -> str:
    """Build a SQL template selecting each key's rows from its latest write.

    The template reads ``{base}`` and ``{upserts}``; the latter must expose each row's write number
    as ``_number``.
    """
    if not upserts:
        return "SELECT * FROM {base}"
    query = f"SELECT * EXCEPT ({_TOMBSTONE_COLUMN}) FROM ({_latest_changes_sql(upserts)}) WHERE NOT {_TOMBSTONE_COLUMN}"
    if base_writes:
        query += f" UNION ALL SELECT * FROM {{base}} {_anti_join_upserts_sql(upserts[-1].key)}"
    return query
