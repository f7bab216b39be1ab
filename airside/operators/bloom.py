"""Bloom filtering to drop non-matching rows before a join's shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each key sets four bits of one 64-bit word. Four keys per word gives about 0.5% false positives.
_KEYS_PER_WORD = 4
_PAGE_WORDS = 1024
# The filter is broadcast in 8 KB pages, so this caps its size at 64 MB.
MAX_PAGES = 8192


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return the rows that may match ``keys_df`` on its columns, without shuffling ``df``.

    A Bloom filter allows false positives, so an exact join must follow. The filter uses two bytes
    per key up to ``max_pages``; beyond that, the false positive rate rises. ``keys_df`` is read
    twice and should be materialized.
    """
    num_pages = min(keys_df.count() // (_KEYS_PER_WORD * _PAGE_WORDS) + 1, max_pages)
    num_words = num_pages * _PAGE_WORDS
    # Cast to the key types, since equal numbers of different widths hash differently.
    cast_keys = ", ".join(
        f"try_cast({name} AS {dtype})" for name, dtype in keys_df.dtypes
    )
    word_index = f"(shiftrightunsigned(xxhash64({cast_keys}), 24) % {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({cast_keys}), {offset}) & 63))"
        for offset in (0, 6, 12, 18)
    )

    zero_words_df = df.sparkSession.range(num_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    bloom_df = (
        keys_df.selectExpr(f"{word_index} AS word", f"{bitmask} AS bits")
        .union(zero_words_df)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.expr(f"word DIV {_PAGE_WORDS} AS _page"))
        .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS _words"))
    )
    page_condition = f"_page = {word_index} DIV {_PAGE_WORDS}"
    unset_bits = f"({bitmask}) & ~_words[int({word_index} % {_PAGE_WORDS})]"
    return df.join(
        F.broadcast(bloom_df),
        F.expr(f"{page_condition} AND ({unset_bits}) = 0"),
        "left_semi",
    )
