"""Boilerplate lines, found as log parsers find message templates, with built-in functions only.

Lines descend a tree of fixed depth: first by their number of tokens, then by each leading token
(He, Zhu, Zheng and Lyu, "Drain: an online log parsing approach with fixed depth tree", 2017).
Tokens with a digit are variable from the start. Within a leaf, the other variable fields are found
by counting instead of by comparing lines one after another, so the result does not depend on the
order of rows and a leaf need not be gathered in one task:

- A token's *support* is the number of different lines of the leaf that have it in the same place.
- A line's *frame* is the support that a share ``similarity`` of its tokens reach.
- A token with at most half that support is variable and becomes ``<*>``.

So a template keeps at least that share of its line, and equal lines always share their template.

The lines of a leaf are brought together before they are split into tokens, so a token that is
unique in its leaf is never shuffled. A leaf too large for that is cut into *slices*, whose tokens
are all counted across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.binding import bind_once
from airside.llm.documents import doc_key, doc_text, get_shuffle_partitions, workspace
from airside.operators.keyed import join_lookup
from airside.sources.scratch import Scratch, materialize

WILDCARD = "<*>"
MIN_DOCUMENTS = 5
LEADING_TOKENS = 2
SIMILARITY = 0.6

_SLICES_PER_TASK = 4


def _normalize_line(line: Column) -> Column:
    """The line's tokens joined by single spaces, with a wildcard for each that holds a digit."""
    spaced = F.regexp_replace(line, r"\s++", " ")
    masked = F.regexp_replace(spaced, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD)
    is_irregular = line.contains("  ") | line.rlike(r"[0-9\t\x0B\f\r]")
    return F.trim(F.when(is_irregular, masked).otherwise(line))


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """(doc, line_no, shape, length, leaf) of every line that is not blank."""
    shape = F.col("shape")
    spaces = F.octet_length(shape) - F.octet_length(
        F.replace(shape, F.lit(" "), F.lit(""))
    )
    return (
        docs.select(doc_key(), doc_text())
        .select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(F.col("line").rlike(r"\S"))
        .select("doc", "line_no", _normalize_line(F.col("line")).alias("shape"))
        .withColumn("length", spaces + 1)
        .withColumn(
            "leaf", F.xxhash64("length", F.substring_index(shape, " ", leading_tokens))
        )
    )


def _required_slice_count(leaves: DataFrame) -> Column:
    """How many slices give each a fraction of an average task's ``lines`` and ``tokens``."""
    lines, tokens = leaves.agg(F.sum("lines"), F.sum("tokens")).first()
    share = F.greatest(F.col("lines") / (lines or 1), F.col("tokens") / (tokens or 1))
    return F.ceil(
        share * _SLICES_PER_TASK * get_shuffle_partitions(leaves.sparkSession)
    )


def _explode_token_cells(lines: DataFrame) -> DataFrame:
    """The tokens of the different lines, less those known to have a support of 1.

    A ``cell`` is one token in one place of one leaf.
    """
    return (
        lines.select("shape_id", "shape", "length", "leaf", "slices")
        .distinct()
        .withColumn("slice", F.pmod(F.xxhash64("shape_id"), "slices"))
        .repartition(get_shuffle_partitions(lines.sparkSession), "leaf", "slice")
        .select("*", F.posexplode(F.split("shape", " ")).alias("place", "token"))
        .withColumn("cell", F.xxhash64("leaf", "place", "token"))
        .withColumn(
            "in_slice", F.count("*").over(Window.partitionBy("cell", "leaf", "slice"))
        )
        .where("in_slice > 1 OR slices > 1")
        .select("shape_id", "length", "place", "token", "cell")
    )


def _extract_templates(cells: DataFrame, similarity: float) -> DataFrame:
    """(shape_id, template) of the lines that have a frame."""

    def with_frame(frame: Column) -> Column:
        steady = F.filter("shared", lambda cell: 2 * cell["support"] > frame)
        variable = F.array_except(
            F.sequence(F.lit(0), F.col("length") - 1), steady["place"]
        )
        wildcard = F.lit(WILDCARD).alias("token")
        placed = F.concat(
            F.transform(steady, lambda cell: cell.dropFields("support")),
            F.transform(
                variable, lambda place: F.struct(place.alias("place"), wildcard)
            ),
        )
        return F.array_join(F.sort_array(placed)["token"], " ")

    needed = F.ceil(F.round(F.col("length") * similarity, 6)).cast("int")
    frame = F.get(F.sort_array("shared.support", asc=False), needed - 1)
    supports = (
        cells.groupBy("cell").agg(F.count("*").alias("support")).where("support > 1")
    )
    return (
        join_lookup(cells, supports, ["cell"], "inner")
        .groupBy("shape_id", "length")
        .agg(F.collect_list(F.struct("place", "token", "support")).alias("shared"))
        .where(needed.between(1, F.size("shared")))
        .select("shape_id", bind_once(frame, with_frame).alias("template"))
    )


def _compute_template_lines(
    docs: DataFrame,
    min_documents: int,
    leading_tokens: int,
    similarity: float,
    scratch: Scratch,
) -> DataFrame:
    """The rows of ``find_template_lines``, valid while ``scratch`` is open."""
    parsed = _parse_lines(docs, leading_tokens)
    leaves = scratch.keep(
        parsed.groupBy("leaf")
        .agg(F.count("*").alias("lines"), F.sum("length").alias("tokens"))
        .where(F.col("lines") >= min_documents)
    )
    sliced = leaves.select("leaf", _required_slice_count(leaves).alias("slices"))
    lines = scratch.keep(
        join_lookup(parsed, sliced, ["leaf"], "inner").withColumn(
            "shape_id", F.unhex(F.md5("shape"))
        )
    )
    generalised = _extract_templates(
        scratch.keep(_explode_token_cells(lines)), similarity
    )
    templates = scratch.keep(
        generalised.withColumn("template_id", F.unhex(F.md5("template")))
    )
    # A line without a frame is its own template.
    placed = join_lookup(lines, templates, ["shape_id"]).selectExpr(
        "doc",
        "line_no",
        "coalesce(template, shape) AS template",
        "coalesce(template_id, shape_id) AS template_id",
    )
    recurring = scratch.keep(
        placed.groupBy("template_id")
        .agg(F.count_distinct("doc").alias("documents"))
        .where(F.col("documents") >= min_documents)
    )
    return join_lookup(placed, recurring, ["template_id"], "inner").drop("template_id")


def find_template_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """(doc, line_no, template, documents) for lines whose template is in ``min_documents`` or more.

    Lines end at a line feed and are numbered from 0. Blank lines have no template. A document
    counts once however often it repeats a line and however many rows it has.
    """
    with workspace(docs.sparkSession) as scratch:
        found = _compute_template_lines(
            docs, min_documents, leading_tokens, similarity, scratch
        )
        return materialize(found)


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """One row per input row: doc_id, n_lines, n_dropped, dropped_lines and the remaining text.

    A recurring template is dropped from every document, so remove copies of whole documents first.
    Other lines stay exactly as they were. A null or empty text has no lines and comes back empty.
    """
    with workspace(docs.sparkSession) as scratch:
        dropped = materialize(
            _compute_template_lines(
                docs, min_documents, leading_tokens, similarity, scratch
            )
            .groupBy("doc")
            .agg(F.sort_array(F.collect_set("line_no")).alias("dropped"))
        )
    numbers = F.coalesce("dropped", F.array().cast("array<int>"))
    text = F.col("text")

    def remaining(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    breaks = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit("\n"), F.lit(""))
    )
    rest = F.when(F.col("dropped").isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), remaining)
    )
    return (
        docs.select(doc_key(), doc_text())
        .join(dropped, "doc", "left")
        .select(
            "doc.doc_id",
            F.when(text == "", 0).otherwise(breaks + 1).cast("long").alias("n_lines"),
            F.size(numbers).cast("long").alias("n_dropped"),
            numbers.alias("dropped_lines"),
            rest.alias("text"),
        )
    )
