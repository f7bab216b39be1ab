"""Test the generic operators against brute-force references and under data skew."""

from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from airside.operators import ordered, quantiles
from airside.operators.bloom import MAX_PAGES, apply_bloom_filter
from airside.operators.graphs import (
    connected_components,
    shortest_path_costs,
    page_rank,
)
from airside.operators.keyed import join_lookup
from airside.sources.scratch import scratch_space
from tests.compare import collect_sorted_rows, settings


@pytest.fixture
def scratch(spark):
    with scratch_space(spark) as space:
        yield space


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("unsliced_rows", [10, 10_000])
def test_ordered_scans_match_python_reference(spark, unsliced_rows):
    rng = random.Random(1)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(40)}"]) for _ in range(600)]
    rows = [
        (key, n, rng.choice([None, None, None, *range(3)]))
        for n, key in enumerate(keys)
    ]
    df = spark.createDataFrame(rows + rows[:1] * 300, "key string, n int, v int")

    expected = []
    for key, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), r[1])), lambda r: r[0]
    ):
        row_ids, values = zip(*((n, v) for _, n, v in group), strict=True)
        for i, n in enumerate(row_ids):
            preceding = [v for v in values[:i] if v is not None]
            lag_and_lead = [
                (values[j],) if 0 <= j < len(values) else None for j in (i - 1, i + 1)
            ]
            group_max = max((v for v in values if v is not None), default=None)
            running_stats = (i, sum(preceding), max(preceding, default=None))
            expected.append(
                (key, n, *lag_and_lead, *running_stats, group_max, len(values))
            )

    scans = {
        "previous": ordered.previous("v"),
        "following": ordered.following("v"),
        "position": ordered.rows_before(),
        "sum": ordered.sum_before("v"),
        "max": ordered.max_before("v"),
        "greatest": ordered.group_max("v"),
        "size": ordered.group_size(),
    }
    conf = {
        ordered.UNSLICED_ROWS_SETTING: unsliced_rows,
        "spark.sql.shuffle.partitions": 50,
    }
    with settings(spark, conf):
        groups = ordered.order_groups(df, ["key"], ["n"], drop_copies=True)
        assert (groups.cut_groups is not None) == (unsliced_rows == 10)
        actual = groups.scan(**scans).rows.select("key", "n", *scans).collect()
    assert sorted(map(tuple, actual), key=lambda r: r[1]) == sorted(
        expected, key=lambda r: r[1]
    )


def test_skewed_group_is_balanced_across_partitions(spark):
    df = spark.range(400_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key", "id")
    scanned_df = (
        ordered.order_groups(df, ["key"], ["id"])
        .scan(position=ordered.rows_before())
        .rows
    )
    assert largest_partition_fraction(scanned_df.where("position >= 0")) < 0.2
    assert scanned_df.where("key = -1 AND position * 3 != id").isEmpty()


def test_lookup_join_with_own_aggregate_uses_skew_join(spark, capsys):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "nullif(if(id % 3 = 0, -1, id % 1000), 7) AS key", "md5(string(id)) AS payload"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        assert all(row["count"] for row in joined_df.collect())
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("quantile", [0, 0.25, 0.9, 1])
def test_quantiles_match_numpy(spark, quantile):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(-9, 60) for _ in range(size)]
        for size in (1, 2, 4, 11, 300)
    }
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "k int, v int"
    )
    conf = {ordered.UNSLICED_ROWS_SETTING: 10, "spark.sql.shuffle.partitions": 20}
    with settings(spark, conf):
        by_key = quantiles.histogram(df, ["k"], "v").groupBy("k")
        result_df = by_key.agg(
            quantiles.nearest_rank_quantile(quantile),
            quantiles.interpolated_quantile(quantile),
        )
        for key, nearest_rank, interpolated in result_df.collect():
            assert nearest_rank == np.quantile(
                groups[key], quantile, method="inverted_cdf"
            )
            assert float(interpolated) == pytest.approx(
                np.quantile(groups[key], quantile)
            )


def test_connected_components_on_chain_star_and_random_graphs(spark, scratch):
    rng = random.Random(2)
    edges = [(f"chain{n:04d}", f"chain{n + 1:04d}") for n in range(1500)]
    edges += [(f"leaf{n}", "star") for n in range(300)] + [("alone", "alone")]
    edges += [(f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(250)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))

    result_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), scratch
    )
    expected = [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]
    assert collect_sorted_rows(result_df) == sorted(expected, key=repr)


def test_shortest_path_prefers_cheaper_path_with_more_hops(spark, scratch):
    edges = [("a", "d", 10), ("a", "b", 1), ("b", "c", 1), ("c", "d", 1), ("d", "e", 1)]
    edges += [("e", "a", 0), ("x", "a", 1)]
    edges_df = scratch.keep(
        spark.createDataFrame(edges, "node string, next string, length int")
    )

    def expand_frontier(frontier_df):
        return frontier_df.join(edges_df, "node").selectExpr(
            "next AS node", "cost + length AS cost"
        )

    source_df = spark.sql("SELECT 'a' AS node, 0 AS cost")
    costs_df = shortest_path_costs(
        source_df, ["node"], "cost", expand_frontier, scratch
    )
    assert dict(costs_df.collect()) == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 4}


def solve_page_rank(edges):
    """Compute reference PageRank scores by solving the linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: n for n, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[index[source], index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    teleport_vector = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix, teleport_vector
    )
    return dict(zip(nodes, scores, strict=True))


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(0, 1, 1), (1, 0, 5)], id="already settled"),
        pytest.param([(0, 1, 1)], id="one sink"),
        pytest.param(
            [(n, (n + 1) % 13, 1) for n in range(13)]
            + [(20, 0, 9), (20, 21, 1), (22, 23, 1), (23, 22, 1), (20, 22, 1)],
            id="cycles, a source and a sink",
        ),
    ],
)
def test_page_rank_converges_to_fixed_point(spark, scratch, edges):
    ranks_df = page_rank(
        spark.createDataFrame(edges, "a int, b int, weight long"), scratch
    )
    scores = dict(ranks_df.select("node", "score").collect())
    assert scores == pytest.approx(solve_page_rank(edges), rel=1e-7)


@pytest.mark.parametrize(("max_pages", "strangers"), [(MAX_PAGES, 0.01), (1, 0.3)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_pages, strangers
):
    df = spark.range(-100_000, 100_000).selectExpr("id % 7 AS batch", "int(id) AS n")
    keys_df = df.where("n % 10 = 0").selectExpr("bigint(n) AS n", "batch")
    filtered_df = apply_bloom_filter(df, keys_df, max_pages)
    assert filtered_df.schema == df.schema
    assert filtered_df.where("n % 10 = 0").count() == 20_000
    assert filtered_df.where("n % 10 != 0").count() < 180_000 * strangers


def test_bloom_filter_handles_duplicates_nulls_boundary_values_and_empty_keys(spark):
    values = [(None,), (0,), (0,), (-(2**63),), (2**63 - 1,)]
    df = spark.createDataFrame(values, "n bigint")
    assert collect_sorted_rows(apply_bloom_filter(df, df)) == collect_sorted_rows(df)
    assert apply_bloom_filter(df, df.limit(0)).isEmpty()
