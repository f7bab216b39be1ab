"""Audit the fixity of replicated WARC files using Merkle trees.

Each replica of an archive is hashed into a tree with records as leaves and offset ranges that grow
16x per level up to the root. Replicas are compared by their roots first, and only the children of
mismatched nodes are compared next, down to the records. Range boundaries are fixed, so a corrupt or
missing record changes one path of the tree and leaves all other branches unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airside.llm.documents import workspace
from airside.llm.warc import hash_folders, hash_records
from airside.sources.scratch import Scratch, materialize

# Bytes covered by a node at each level, from the lowest up to the root. A node's children are at
# most 16 nodes or, at the lowest level, the records that start in its 64 KiB range.
RANGE_BYTES = (1 << 16, 1 << 20, 1 << 24, 1 << 28, 1 << 32)

_RECORD_VERSION_TYPE = (
    "struct<replica: string, length: long, record_id: string, digest: string>"
)
_LOCATION_KEY = ["archive", "replica", "offset"]
_MISMATCH_CONDITION = "agreed IS NULL OR NOT found.digest <=> agreed.digest"


def _range_start(width: int) -> Column:
    return F.col("offset") - F.col("offset") % width


def _build_parent_nodes(children_df: DataFrame, width: int) -> DataFrame:
    """Hash each range's sorted (offset, digest) pairs, prefixed with ``width`` to tag the level."""
    sorted_children = F.sort_array(F.collect_set(F.struct("offset", "digest")))
    serialized = F.transform(
        sorted_children,
        lambda child: F.concat_ws(":", child["offset"], child["digest"]),
    )
    return (
        children_df.groupBy("replica", "archive", _range_start(width).alias("start"))
        .agg(
            F.sha2(F.concat_ws(",", F.lit(str(width)), serialized), 256).alias("digest")
        )
        .withColumnRenamed("start", "offset")
    )


def build_merkle_levels(
    records_df: DataFrame, scratch: Scratch, widths: Sequence[int] = RANGE_BYTES
) -> list[DataFrame]:
    """Return the (replica, archive, offset, digest) nodes of each level, ending with the roots."""
    levels = [records_df]
    for width in widths:
        levels.append(scratch.keep(_build_parent_nodes(levels[-1], width)))
    return levels[1:]


def _find_mismatched_nodes(nodes_df: DataFrame, n_replicas: int) -> DataFrame:
    """Return the (archive, offset) keys that are missing from a replica or whose digests differ."""
    differs = (F.count("*") < n_replicas) | (F.min("digest") != F.max("digest"))
    return (
        nodes_df.groupBy("archive", "offset")
        .agg(differs.alias("differs"))
        .where("differs")
    )


def find_suspect_records(
    records_df: DataFrame,
    levels: list[DataFrame],
    n_replicas: int,
    widths: Sequence[int] = RANGE_BYTES,
) -> DataFrame:
    """Return the records reached by traversing only mismatched nodes down from the roots."""
    nodes_df = levels[-1]
    for children_df, width in reversed(
        list(zip([records_df, *levels[:-1]], widths, strict=True))
    ):
        parents_df = _find_mismatched_nodes(nodes_df, n_replicas).selectExpr(
            "archive", "offset AS parent"
        )
        keyed_df = children_df.withColumn("parent", _range_start(width))
        nodes_df = keyed_df.join(parents_df, ["archive", "parent"], "left_semi").drop(
            "parent"
        )
    return nodes_df


def _missing_version(replica: Column) -> Column:
    return F.struct(replica, F.lit(None), F.lit(None), F.lit(None)).cast(
        _RECORD_VERSION_TYPE
    )


def _diff_against_majority(
    suspects_df: DataFrame, replicas: Sequence[str]
) -> DataFrame:
    """Return (archive, replica, offset, found, agreed) where a replica differs from the majority.

    The majority vote is taken per offset, and a missing record also counts as a vote.
    """

    def get_versions(replica: Column) -> Column:
        versions = F.filter("present", lambda version: version["replica"] == replica)
        return F.when(F.size(versions) > 0, versions).otherwise(
            F.array(_missing_version(replica))
        )

    def has_majority(version: Column) -> Column:
        matching = F.filter(
            "versions", lambda other: other["digest"].eqNullSafe(version["digest"])
        )
        return 2 * F.size(matching) > F.size("versions")

    return (
        suspects_df.groupBy("archive", "offset")
        .agg(
            F.collect_set(F.struct("replica", "length", "record_id", "digest")).alias(
                "present"
            )
        )
        .withColumn(
            "versions", F.flatten(F.transform(F.lit(list(replicas)), get_versions))
        )
        .withColumn("agreed", F.get(F.filter("versions", has_majority), 0))
        .withColumn("found", F.explode("versions"))
        .where(_MISMATCH_CONDITION)
        .select("archive", "found.replica", "offset", "found", "agreed")
    )


def _find_moved_records(diff_df: DataFrame) -> DataFrame:
    """Return the diff columns plus ``found_at`` for intact records found at a different offset.

    Identical records within a file are paired in offset order, so each is matched only once.
    """

    def rank_by_offset(side: str) -> DataFrame:
        digest_window = Window.partitionBy("archive", "replica", "digest").orderBy(
            "offset"
        )
        return (
            diff_df.where(f"agreed IS NOT NULL AND {side}.digest IS NOT NULL")
            .select(*_LOCATION_KEY, side, f"{side}.digest")
            .withColumn("turn", F.row_number().over(digest_window))
        )

    found_df = rank_by_offset("found").withColumnRenamed("offset", "found_at")
    matched_df = rank_by_offset("agreed").join(
        found_df, ["archive", "replica", "digest", "turn"]
    )
    return matched_df.drop("digest", "turn")


def _build_findings(diff_df: DataFrame, moves_df: DataFrame) -> DataFrame:
    """Assign a status to each moved record and each difference that the moves do not explain."""
    remaining_df = diff_df
    for side, offset_col in (("agreed", "offset"), ("found", "found_at")):
        moved_keys_df = moves_df.selectExpr(
            "archive", "replica", f"{offset_col} AS offset", "true AS moved"
        )
        version = F.when(F.col("moved"), _missing_version(F.col("replica"))).otherwise(
            F.col(side)
        )
        remaining_df = (
            remaining_df.join(moved_keys_df, _LOCATION_KEY, "left")
            .withColumn(side, version)
            .drop("moved")
        )
    status = """CASE WHEN found_at IS NOT NULL THEN 'moved' WHEN agreed IS NULL THEN 'disputed'
                     WHEN found.digest IS NULL THEN 'missing'
                     WHEN agreed.digest IS NULL THEN 'unexpected' ELSE 'altered' END"""
    return moves_df.unionByName(
        remaining_df.where(_MISMATCH_CONDITION), allowMissingColumns=True
    ).selectExpr(
        "archive",
        "replica",
        f"{status} AS status",
        "offset",
        "coalesce(found.length, agreed.length) AS length",
        "coalesce(agreed.record_id, found.record_id) AS record_id",
        "found.digest",
        "agreed.digest AS expected_digest",
        "found_at",
    )


def audit(
    archives_df: DataFrame, replicas: Sequence[str], widths: Sequence[int] = RANGE_BYTES
) -> DataFrame:
    """Audit (replica, archive, content) rows, expecting every archive in all ``replicas``.

    The result has columns archive, replica, root, status, offset, length, record_id, digest,
    expected_digest and found_at. Each replica of an archive gets one row with status ``intact``, or
    one row per record that is ``altered``, ``missing`` or ``unexpected`` relative to the majority
    of replicas. Without a majority, e.g. when two replicas differ, all versions are ``disputed``.
    Inserted or deleted bytes shift later records: an intact record is reported as ``moved`` from
    ``offset`` to ``found_at``, and a corrupt one as missing at one offset and unexpected at another.

    Null names and contents are treated as empty, and duplicate rows count once. Unlisted replicas
    and extra columns are ignored. A missing file has a null root. Empty input returns no rows.
    """
    return _audit_records(
        hash_records(archives_df), list(dict.fromkeys(replicas)), widths
    )


def audit_folders(
    spark: SparkSession, folders: Mapping[str, str], widths: Sequence[int] = RANGE_BYTES
) -> DataFrame:
    """Return the ``audit`` report for the WARC files under each replica's folder.

    Files are read in bounded memory. An empty file is treated as missing.
    """
    return _audit_records(hash_folders(spark, folders), list(folders), widths)


def _audit_records(
    hashed_df: DataFrame, replicas: list[str], widths: Sequence[int]
) -> DataFrame:
    with workspace(hashed_df.sparkSession) as scratch:
        records_df = scratch.keep(hashed_df.where(F.col("replica").isin(replicas)))
        levels = build_merkle_levels(records_df, scratch, widths)
        suspects_df = find_suspect_records(records_df, levels, len(replicas), widths)
        diff_df = scratch.keep(_diff_against_majority(suspects_df, replicas))
        findings_df = _build_findings(
            diff_df, scratch.keep(_find_moved_records(diff_df))
        )
        roots_df = (
            levels[-1]
            .groupBy("archive")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("replica", "digest"))).alias(
                    "roots"
                )
            )
            .select("archive", "roots", F.explode(F.lit(replicas)).alias("replica"))
            .select(
                "archive", "replica", F.try_element_at("roots", "replica").alias("root")
            )
        )
        return materialize(
            roots_df.join(findings_df, ["archive", "replica"], "left").fillna(
                {"status": "intact"}
            )
        )
