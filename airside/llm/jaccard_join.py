"""A self-join on the Jaccard similarity of word n-grams, with Bayesian candidate pruning.

1. Texts with the same words are deduplicated into one *node*, so duplicates add no comparisons.
2. Nodes that match in a band of their MinHash signatures are candidates. The node with the smallest
   hash is the bucket's *leader*, and all buckets with the same leader form a *neighbourhood*, so a
   text is shuffled once per leader rather than once per band.
3. A large neighbourhood is split into blocks, and each block pair forms a *tile* of bounded size.
4. Within a tile, the signatures of a candidate pair are compared incrementally, and the pair is
   pruned once its probability of reaching the threshold is below the tolerance (Satuluri and
   Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search", 2012). The
   remaining pairs are verified on their full shingle sets. Each pair is assigned to its first
   matching band, so it is counted once.

Pairs are never materialized as rows: a tile emits each node's link count and component root.

A large cluster of near-duplicates would still need a quadratic number of tiles, so the members of a
large neighbourhood are first compared with its most central member. Those within half the threshold
distance form a *core*: by the triangle inequality they are all linked and need no pairwise
comparison. If link counts are not required, every member linked to the centre joins the core.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airside.llm.arrays import strings_to_buffers, factorize, iter_text_chunks
from airside.llm.documents import (
    KEY_TYPE,
    doc_key,
    doc_text,
    apply_dedup_decisions,
    workspace,
)
from airside.llm.minhash import (
    SIGNATURE_TYPE,
    jaccard_similarity,
    prune_candidate_pairs,
    build_pruning_schedule,
    shingle_hashes,
    compute_signatures,
)
from airside.operators.graphs import connected_components
from airside.operators.keyed import join_lookup, first_per_key
from airside.sources.scratch import Scratch, materialize
from airside.sources.tables import create_empty_df

_SKETCH_SCHEMA = f"doc {KEY_TYPE}, node binary, shingles long, signature binary"
_CORE_SCHEMA = "node binary, copies long, core binary"
_LINK_SCHEMA = pa.schema(
    {"node": pa.binary(), "root": pa.binary(), "links": pa.int64()}
)


@dataclass(frozen=True)
class JoinOptions:
    """Similarity join settings. The defaults miss about 4 in a million pairs at the threshold.

    That is ``(1 - threshold ** band_size) ** bands`` for never becoming a candidate, plus less than
    ``tolerance`` for being pruned; at a similarity of 0.85 the false negative rate is below 1e-8.
    A block has about ``block_nodes`` texts or ``block_shingles`` shingles, whichever comes first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-7
    block_nodes: int = 512
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.bands <= 64):
            raise ValueError(
                "The threshold must be in (0, 1], and there are 1 to 64 bands."
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size


def _compute_sketches(docs: DataFrame, options: JoinOptions) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, offsets = shingle_hashes(chunk["text"], options.shingle_words)
            doc_shingles = np.split(shingles, offsets[1:-1])
            node_ids = [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in doc_shingles
            ]
            signatures = compute_signatures(shingles, offsets, options.hashes)
            yield pa.record_batch(
                {
                    "doc": chunk["doc"],
                    "node": pa.array(node_ids, pa.binary()),
                    "shingles": np.diff(offsets),
                    "signature": [signature.tobytes() for signature in signatures],
                }
            )

    return docs.select(doc_key(), doc_text()).mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _build_neighbourhoods(nodes: DataFrame, options: JoinOptions) -> DataFrame:
    """Group LSH buckets by leader and return (leader, node, shingles, led, company).

    ``led`` is a bitmask of the bands in which the node's bucket has this leader, and ``company`` is
    the total size of those buckets.
    """
    band_bytes = options.band_size * SIGNATURE_TYPE.itemsize
    bucket_entries = nodes.selectExpr(
        "node",
        "shingles",
        "signature",
        f"explode(sequence(0, {options.bands - 1})) AS band",
    ).selectExpr(
        "node",
        "shingles",
        f"shiftleft(xxhash64(substr(signature, band * {band_bytes} + 1, {band_bytes})), 6) | band AS bucket",
    )
    leaders = (
        bucket_entries.groupBy("bucket")
        .agg(F.min(F.xxhash64("node")).alias("leader"), F.count("*").alias("size"))
        .where("size > 1")
    )
    return (
        join_lookup(bucket_entries, leaders, ["bucket"], "inner")
        .groupBy("leader", "node", "shingles")
        .agg(
            F.expr("bit_or(shiftleft(1L, int(bucket & 63))) AS led"),
            F.sum("size").alias("company"),
        )
    )


def _required_block_count(options: JoinOptions, count: str, shingles: str) -> Column:
    """Return the number of blocks needed, given SQL expressions for member and shingle counts."""
    fill_ratio = f"greatest(({count}) / {options.block_nodes}, ({shingles}) / {options.block_shingles})"
    return F.expr(f"least(ceil({fill_ratio}), {count})")


def _with_texts(nodes: DataFrame, members: DataFrame, docs: DataFrame) -> DataFrame:
    """Return (node, copies, signature, text) for nodes in at least one candidate pair."""
    candidate_nodes = nodes.join(members, "node", "left_semi")
    texts = docs.select(doc_key(), doc_text()).join(candidate_nodes, "doc")
    return first_per_key(texts, ["doc"], ["node"]).select(
        "node", "copies", "signature", "text"
    )


def _assign_cores(
    members: DataFrame, texts: DataFrame, min_similarity: float, options: JoinOptions
) -> DataFrame:
    """Return (node, copies, core) for members with at least ``min_similarity`` to a centre.

    A neighbourhood's centre is the member with the largest total bucket size (``company``). A node
    is compared only with the centre of its largest neighbourhood, so it joins at most one core.
    """

    def match_to_centre(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_centre", "descending"), ("node", "ascending")])
        member_idx = np.flatnonzero(~block["is_centre"].to_numpy())
        shingles = shingle_hashes(block["text"].combine_chunks(), options.shingle_words)
        matched_idx = member_idx[
            jaccard_similarity(*shingles, np.zeros_like(member_idx), member_idx)
            >= min_similarity
        ]
        core = block["node"].take(np.zeros_like(matched_idx))
        return (
            block.select(["node", "copies"])
            .take(matched_idx)
            .append_column("core", core)
        )

    assignments = (
        members.groupBy("node")
        .agg(
            F.max(F.struct("blocks", "leader")).alias("home"),
            F.sum("company").alias("company"),
        )
        .select("node", "company", "home.*")
    )
    centres = first_per_key(
        assignments, ["leader"], [F.desc("company"), "node"]
    ).selectExpr(
        "leader",
        "node",
        "explode(sequence(0, blocks - 1)) AS block",
        "true AS is_centre",
    )
    block_members = assignments.selectExpr(
        "leader", "node", "pmod(hash(node), blocks)", "false"
    )
    blocks = centres.union(block_members).join(texts, "node").groupBy("leader", "block")
    return blocks.applyInArrow(match_to_centre, _CORE_SCHEMA)


def _plan_block_layouts(members: DataFrame, options: JoinOptions) -> DataFrame:
    """Return each leader's largest multi-block core, if any, and core and non-core block counts."""
    block_count = partial(_required_block_count, options)
    is_large_core = F.isnotnull("core") & (block_count("n", "shingles") > 1)
    return (
        members.groupBy("leader", "core")
        .agg(F.count("*").alias("n"), F.sum("shingles").alias("shingles"))
        .groupBy("leader")
        .agg(
            F.max(F.when(is_large_core, F.struct("n", "shingles", "core"))).alias(
                "main"
            ),
            *(F.sum(name).alias(name) for name in ("n", "shingles")),
        )
        .select(
            "leader",
            F.col("main.core").alias("main_core"),
            block_count("nvl(main.n, 0)", "nvl(main.shingles, 0)").alias("core_blocks"),
            block_count("n - nvl(main.n, 0)", "shingles - nvl(main.shingles, 0)").alias(
                "rim_blocks"
            ),
        )
    )


def _replicate_to_tiles(
    members: DataFrame, layouts: DataFrame, texts: DataFrame
) -> DataFrame:
    """Replicate each member and its text to every tile (leader, low, high) containing its block.

    The blocks of the main core are numbered last and are never paired with each other.
    """
    block_sql = "if(in_core, rim_blocks + pmod(hash(node), core_blocks), pmod(hash(node), rim_blocks))"
    tile_count_sql = "rim_blocks + if(in_core, 0, core_blocks)"
    return (
        join_lookup(members, layouts.where("rim_blocks > 0"), ["leader"], "inner")
        .withColumn("in_core", F.expr("coalesce(core = main_core, false)"))
        .join(texts, "node")
        .selectExpr(
            "*",
            f"{block_sql} AS block",
            f"explode(sequence(0, {tile_count_sql} - 1)) AS other",
        )
        .selectExpr(
            "leader",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            *"block node core copies led signature text".split(),
        )
    )


def _candidates(
    tile: pa.Table, signatures: np.ndarray, bands: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs that share no core and whose first common bucket has this tile's leader."""
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    band_type = pa.binary(signatures[0].nbytes // bands)
    band_values = pa.Array.from_buffers(
        band_type, len(signatures) * bands, [None, pa.py_buffer(signatures)]
    )
    buckets = factorize(band_values).astype(np.int32).reshape(-1, bands)
    band_matches = buckets[left, None] == buckets[None, right]
    is_candidate = band_matches.any(axis=2) & (
        tile["led"].to_numpy()[left, None] >> band_matches.argmax(axis=2) & 1 > 0
    )
    core = (
        tile["core"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_candidate &= (core[left, None] != core[right]) | (core[right] < 0)
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if low == high else is_candidate
    )
    return left[rows], right[columns]


def _find_component_roots(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in the connected component of each of ``count`` rows."""
    roots = np.arange(count)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        roots = roots[roots]
    return roots


def _tile_links(tiles: DataFrame, options: JoinOptions) -> DataFrame:
    """Return (node, root, links) for each tile in which a node has a link."""
    schedule = build_pruning_schedule(
        options.hashes, options.threshold, options.tolerance
    )

    def compute_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        signatures = strings_to_buffers(tile["signature"].combine_chunks())[0].view(
            SIGNATURE_TYPE
        )
        signatures = signatures.reshape(len(tile), -1)
        left, right = prune_candidate_pairs(
            signatures, *_candidates(tile, signatures, options.bands), schedule
        )
        if not len(left):
            return _LINK_SCHEMA.empty_table()

        has_candidate = (
            np.bincount(np.concatenate([left, right]), minlength=len(tile)) > 0
        )
        texts = tile["text"].filter(has_candidate).combine_chunks()
        text_idx = np.cumsum(has_candidate) - 1
        shingles = shingle_hashes(texts, options.shingle_words)
        is_linked = (
            jaccard_similarity(*shingles, text_idx[left], text_idx[right])
            >= options.threshold
        )
        left, right = left[is_linked], right[is_linked]

        link_weights = tile["copies"].to_numpy()[np.concatenate([right, left])]
        link_counts = np.bincount(
            np.concatenate([left, right]), link_weights, len(tile)
        ).astype(np.int64)
        roots = tile["node"].take(_find_component_roots(len(tile), left, right))
        return pa.table([tile["node"], roots, link_counts], schema=_LINK_SCHEMA).filter(
            link_counts > 0
        )

    grouped = tiles.groupBy("leader", "low", "high")
    return grouped.applyInArrow(compute_links, "node binary, root binary, links long")


def _find_similarity_links(
    nodes: DataFrame,
    docs: DataFrame,
    options: JoinOptions,
    count_links: bool,
    scratch: Scratch,
) -> DataFrame:
    """Return (node, root, links) for each tile and core in which a node has a link."""
    members = scratch.keep(_build_neighbourhoods(nodes, options))
    texts = scratch.keep(_with_texts(nodes, members, docs))
    block_count = _required_block_count(options, "count(*)", "sum(shingles)").alias(
        "blocks"
    )
    large_neighbourhoods = (
        members.groupBy("leader").agg(block_count).where("blocks > 1")
    )
    if large_neighbourhoods.isEmpty():
        cores = create_empty_df(docs.sparkSession, StructType.fromDDL(_CORE_SCHEMA))
    else:
        min_similarity = (
            (1 + options.threshold) / 2 if count_links else options.threshold
        )
        core_candidates = join_lookup(
            members, large_neighbourhoods, ["leader"], "inner"
        )
        cores = scratch.keep(
            _assign_cores(core_candidates, texts, min_similarity, options)
        )
    core_sizes = cores.groupBy("core").agg(F.sum("copies").alias("size"))
    core_links = join_lookup(cores, core_sizes, ["core"]).selectExpr(
        "node", "core", "size - copies"
    )
    members = members.join(cores.drop("copies"), "node", "left")
    tile_links = _tile_links(
        _replicate_to_tiles(
            members, scratch.keep(_plan_block_layouts(members, options)), texts
        ),
        options,
    )
    return scratch.keep(tile_links.union(core_links))


def find_near_copies(
    docs: DataFrame, options: JoinOptions = JoinOptions(), count_links: bool = True
) -> DataFrame:
    """Return doc_id, class_id, class_size, n_links, kept and the key ``doc`` for each input row.

    Two rows are linked if their shingle sets, built from lower-cased, whitespace-delimited words,
    have a Jaccard similarity of at least the threshold. A class is a connected component identified
    by its smallest id, and ``kept`` marks that document. A text shorter than a shingle is linked
    only to texts with the same words. Null and blank texts have no links and form singleton
    classes. Duplicate rows are linked to each other. Texts are never truncated.
    Disabling ``count_links`` gives the same classes at lower cost and omits ``n_links``.
    """
    with workspace(docs.sparkSession) as scratch:
        sketches = scratch.keep(_compute_sketches(docs, options))
        nonblank_sketches = sketches.where("node IS NOT NULL")
        nodes = scratch.keep(
            nonblank_sketches.groupBy("node", "shingles", "signature").agg(
                F.min("doc").alias("doc"), F.count("*").alias("copies")
            )
        )
        links = _find_similarity_links(nodes, docs, options, count_links, scratch)
        components = connected_components(links.select("node", "root"), scratch)
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        labelled_nodes = (
            nodes.join(components, "node", "left")
            .join(degrees, "node", "left")
            .selectExpr(
                "node",
                "doc",
                "copies",
                "coalesce(component, node) AS component",
                "coalesce(links, 0) + copies - 1 AS n_links",
            )
        )
        classes = labelled_nodes.groupBy("component").agg(
            F.min("doc").alias("first"), F.sum("copies").alias("class_size")
        )
        node_classes = join_lookup(labelled_nodes, classes, ["component"]).drop("doc")
        columns = ["doc", "first", "class_size", "n_links"]
        nonblank_docs = join_lookup(
            nonblank_sketches.select("doc", "node"), node_classes, ["node"]
        ).select(*columns)
        blank_docs = sketches.where("node IS NULL").selectExpr("doc", "doc", "1L", "0L")
        return materialize(
            nonblank_docs.union(blank_docs).selectExpr(
                "doc.doc_id",
                "first.doc_id AS class_id",
                "class_size",
                *(["n_links"] if count_links else []),
                "doc = first AS kept",
                "doc",
            )
        )


def drop_near_copies(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id per class; null ids sort first."""
    return apply_dedup_decisions(
        docs, find_near_copies(docs, options, count_links=False)
    )
