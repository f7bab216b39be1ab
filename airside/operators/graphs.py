"""Graph algorithms implemented as iterative joins.

Every pass is checkpointed to scratch space, so query plans stay short and a lost executor costs at
most one pass. Only aggregates that control the iteration are collected to the driver, never nodes
or edges. Neighbours are aggregated rather than collected into lists, so memory use is independent
of node degree. Results can be read only while the scratch space is open.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.operators.keyed import join_lookup
from airside.sources.scratch import Scratch

_PASSES_PER_PRIORITY = 3
_STEPS_PER_PASS = 10


def connected_components(input_edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, component, size) for each node, labelling components by their smallest node.

    Each pass merges every node into its neighbour with the lowest hash. The graph shrinks by a
    fraction each time, so the number of passes is logarithmic in its size, even for one long
    chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Pass
    isolated nodes as self-loops. ``input_edges_df`` is a two-column edge list and is read twice.
    """
    edges_df = input_edges_df.toDF("a", "b")
    mappings = []
    for pass_index in count():
        # Reusing a seed for a few passes collapses stars quickly; changing it shortens long chains.
        seed = pass_index // _PASSES_PER_PRIORITY
        candidates = ", ".join(
            f"struct(xxhash64({seed}, {column}) AS priority, {column} AS node)"
            for column in "ab"
        )
        mapping_df = scratch.keep(
            edges_df.selectExpr(
                "explode(array(a, b)) AS node", f"least({candidates}) AS lowest"
            )
            .groupBy("node")
            .agg(F.min("lowest")["node"].alias("merged"))
        )
        mappings.append(mapping_df)
        edges_df = scratch.keep(_contract_edges(edges_df, mapping_df))
        if edges_df.isEmpty():
            break

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        final_labels_df = labels_df.toDF("merged", "final")
        labels_df = join_lookup(mapping_df, final_labels_df, ["merged"]).selectExpr(
            "node", "coalesce(final, merged) AS merged"
        )
    labels_df = scratch.keep(labels_df)
    components_df = labels_df.groupBy("merged").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(labels_df, components_df, ["merged"]).drop("merged")


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges_df = join_lookup(
            edges_df, mapping_df.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    return (
        edges_df.where("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def shortest_path_costs(
    sources_df: DataFrame,
    key: Sequence[str],
    cost_column: str,
    expand_frontier: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Return the minimum cost of reaching each ``key`` from ``sources_df`` in any number of hops.

    ``expand_frontier`` maps (key, cost) rows to those reachable in one more hop. Only keys whose
    cost improved in the last pass are expanded, and all searches in ``sources_df`` run together.
    """
    best_df = frontier_df = sources_df.select(*key, cost_column)
    while True:
        candidates_df = expand_frontier(frontier_df).selectExpr(
            *key, f"{cost_column} AS offered"
        )
        costs_df = (
            best_df.selectExpr(*key, f"{cost_column} AS known")
            .unionByName(candidates_df, allowMissingColumns=True)
            .groupBy(*key)
            .agg(
                F.expr(f"least(min(known), min(offered)) AS {cost_column}"),
                F.expr(
                    "coalesce(min(offered) < min(known), min(known) IS NULL) AS improved"
                ),
            )
        )
        costs_df = scratch.keep(costs_df)
        best_df = costs_df.drop("improved")
        frontier_df = costs_df.where("improved").drop("improved")
        if frontier_df.isEmpty():
            return best_df


def page_rank(
    edges_df: DataFrame,
    scratch: Scratch,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Return PageRank as (node, out_weight, in_weight, score) for (source, target, weight) edges.

    A dangling node distributes its score over all nodes. That only scales the solution, so the
    iteration omits this term and the scores are normalised to sum to 1 at the end. Iteration stops
    when the residual norm is at most ``tolerance``.
    """
    edges_df = scratch.keep(edges_df.toDF("source", "target", "weight"))
    nodes_df = (
        edges_df.selectExpr(
            "stack(2, source, weight, NULL, target, NULL, weight) AS (node, out, in)"
        )
        .groupBy("node")
        .agg(
            *(
                F.expr(f"coalesce(sum(`{direction}`), 0) AS {direction}_weight")
                for direction in ("out", "in")
            )
        )
    )
    # A zero-weight self-loop preserves each node and its previous scores through every step.
    transitions_df = scratch.keep(
        join_lookup(edges_df.withColumnRenamed("source", "node"), nodes_df, ["node"])
        .selectExpr("node", "target", "weight / out_weight AS share", "false AS loop")
        .union(nodes_df.selectExpr("node", "node", "0D", "true"))
    )
    scores_df = transitions_df.where("loop").selectExpr("node", "1D AS score")
    residual_norm = np.inf
    while residual_norm > tolerance:
        scores_df, residual_norm = _extrapolate(
            scratch.keep(_run_power_iterations(transitions_df, scores_df, damping))
        )
    total_score = scores_df.agg(F.sum("score")).scalar()
    return nodes_df.join(
        scores_df.withColumn("score", F.col("score") / total_score), "node"
    )


def _run_power_iterations(
    transitions_df: DataFrame, scores_df: DataFrame, damping: float
) -> DataFrame:
    """Run one pass, returning initial scores as ``s0`` and iterates as ``s1``, ``s2``, etc."""
    iterates_df = scores_df.toDF("node", "s0")
    for step in range(_STEPS_PER_PASS):
        next_score = (
            f"1 - {damping}D + {damping}D * sum(share * s{step}) AS s{step + 1}"
        )
        previous_scores = [
            f"max(if(loop, s{i}, NULL)) AS s{i}" for i in range(step + 1)
        ]
        iterates_df = (
            transitions_df.join(iterates_df, "node")
            .groupBy(F.expr("target AS node"))
            .agg(*map(F.expr, [*previous_scores, next_score]))
        )
    return iterates_df


def _extrapolate(iterates_df: DataFrame) -> tuple[DataFrame, float]:
    """Return the weighted mean of the iterates that minimizes the residual, and the residual norm.

    Flights make round trips, so plain power iteration oscillates between hubs and spokes and
    converges slowly. Extrapolation cancels the oscillation and needs about a third of the steps
    (Sidi, "Vector extrapolation methods with applications to solution of large systems of equations
    and to PageRank computations", 2008).
    """
    steps = range(_STEPS_PER_PASS)
    residuals_df = iterates_df.selectExpr(
        *(
            f"(s{i + 1} - s{i}) / sqrt(greatest(s{len(steps)}, 0.1)) AS m{i}"
            for i in steps
        )
    )
    rows, columns = np.triu_indices(len(steps))
    gram_matrix = np.zeros((len(steps), len(steps)))
    gram_matrix[rows, columns] = gram_matrix[columns, rows] = residuals_df.selectExpr(
        *(f"coalesce(sum(m{i} * m{j}), 0)" for i, j in zip(rows, columns, strict=True))
    ).first()
    regularized_gram = gram_matrix / (gram_matrix.trace() or 1) + 1e-14 * np.eye(
        len(steps)
    )
    weights = np.linalg.solve(regularized_gram, np.ones(len(steps)))
    weights /= weights.sum()
    mean_expr = " + ".join(f"{weight}D * s{i + 1}" for i, weight in enumerate(weights))
    return (
        iterates_df.selectExpr("node", f"{mean_expr} AS score"),
        abs(weights @ gram_matrix @ weights) ** 0.5,
    )
