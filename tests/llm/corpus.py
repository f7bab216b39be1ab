"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from airside.expected_sql import build_expected_sql

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """doc row node score digest survives slot word bits start end spans sections ids kept
    keep_id line shape leaf template dropped owner anchors count found item_id _place""".split()


def random_words(seed, count, vocabulary=5000) -> list[str]:
    """Generate random words containing only letters."""
    rng = random.Random(seed)
    numbers = (str(rng.randrange(vocabulary)) for _ in range(count))
    return [
        "w" + number.translate(str.maketrans("0123456789", "aeioustnrl"))
        for number in numbers
    ]


def random_text(seed, count, vocabulary=5000) -> str:
    return " ".join(random_words(seed, count, vocabulary))


def table(spark, rows, id_column="doc_id"):
    """Build a multi-partition (id, text) DataFrame with extra columns to expose name collisions."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMNS if name != id_column
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_expected_sql(data_dir, query_name):
    """Run the named query's expected SQL in DuckDB on the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(build_expected_sql(query_name)).to_arrow_table()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
