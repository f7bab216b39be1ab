"""Exact deduplication by progressive refinement.

Texts are grouped by length and then by a prefix hash, and singleton groups are pruned at each step.
Only the remaining candidates are lowercased and hashed in full. No text is shuffled: each step
passes its candidate groups to the next scan as a fixed-size bitmap. A group that collides with a
candidate in the bitmap is just checked again in the next step, so the bitmap size affects the cost
but never the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.llm.documents import (
    doc_id,
    doc_key,
    doc_text,
    apply_dedup_decisions,
    workspace,
)
from airside.operators.keyed import join_lookup
from airside.sources.scratch import Scratch, materialize

PREFIX_CHARS = 64

# A bitmap is broadcast as at most 2 ** 20 rows of two longs.
BITMAP_BITS = 1 << 26


def _ascii_lower_digests(texts: pa.Array) -> pa.Array:
    digests = [
        hashlib.sha256(text.as_buffer()).digest() if text.is_valid else None
        for text in pc.ascii_lower(texts)
    ]
    return pa.array(digests, pa.binary())


def ascii_lower_sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 text after lowercasing only A-Z."""
    return F.arrow_udf(_ascii_lower_digests, "binary")(text)


def find_copies(
    docs: DataFrame,
    carry: Mapping[str, Column] | None = None,
    prefix_chars: int = PREFIX_CHARS,
    bitmap_bits: int = BITMAP_BITS,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the ``carry`` expressions for each input row.

    Texts are duplicates if they are identical after lowercasing A-Z; null and empty texts are
    treated as equal. Each group keeps its largest id, or a null id only if it has no other.
    Repeated rows all count toward ``group_size`` and get the same result. The last column, ``doc``,
    holds the document key for rows that were hashed in full.
    """
    carry_cols = [column.alias(name) for name, column in (carry or {}).items()]
    length = F.octet_length(doc_text())
    # Case folding beyond A-Z is safe here: it only passes more candidates to the last step.
    prefix_hash = F.xxhash64(length, F.upper(F.substring(doc_text(), 1, prefix_chars)))

    with workspace(docs.sparkSession) as scratch:
        flagged_df = docs.select(doc_id(), doc_text()).withColumn(
            "survives", F.lit(True)
        )
        for group_key in (length, prefix_hash):
            flagged_df = _prune_singletons(flagged_df, group_key, bitmap_bits, scratch)
        digests_df = materialize(
            flagged_df.select(
                "doc_id",
                F.when(F.col("survives"), doc_key()).alias("doc"),
                ascii_lower_sha256(F.when(F.col("survives"), F.col("text"))).alias(
                    "digest"
                ),
                *carry_cols,
            )
        )

    candidates_df = digests_df.where("digest IS NOT NULL")
    groups_df = candidates_df.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons_df = digests_df.where("digest IS NULL").selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size"
    )
    is_kept = F.expr("doc_id <=> keep_id AS kept")
    return (
        join_lookup(candidates_df, groups_df, ["digest"])
        .unionByName(singletons_df)
        .select("doc_id", "keep_id", "group_size", is_kept, *(carry or {}), "doc")
    )


def _prune_singletons(
    df: DataFrame, group_key: Column, bitmap_bits: int, scratch: Scratch
) -> DataFrame:
    """Clear ``survives`` for rows whose ``group_key`` is unique among the remaining candidates."""
    slotted_df = df.withColumn(
        "slot", F.pmod(F.xxhash64(group_key), F.lit(bitmap_bits))
    )
    bitmap_df = scratch.keep(
        slotted_df.where("survives")
        .groupBy(group_key, "slot")
        .count()
        .where("count > 1")
        .groupBy(F.expr("slot DIV 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
    )
    return slotted_df.join(
        F.broadcast(bitmap_df), F.expr("word = slot DIV 64"), "left"
    ).selectExpr(
        "doc_id", "text", "survives AND bit_get(bits, int(slot % 64)) <=> 1 AS survives"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the largest id in each exact-duplicate group."""
    return apply_dedup_decisions(docs, find_copies(docs))
