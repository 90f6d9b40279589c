"""Tests for salted joins, connected components and candidate pair generation within buckets."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from driftgauge.llm.buckets import generate_hub_pairs, generate_cross_component_pairs
from driftgauge.llm.components import connected_components
from driftgauge.llm.joins import attach
from tests.llm.corpus import find_components_union_find, table


def assert_components(spark, edges):
    expected = find_components_union_find(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(connected_components(table(spark, "a long, b long", edges)).collect())
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(300), 300)
    star_edges = [(9000, leaf) for leaf in range(2000, 2200)]
    random_edges = [
        (rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(300)
    ]
    assert_components(
        spark,
        [
            *pairwise(shuffled_nodes),
            *pairwise(range(1000, 1200)),
            *star_edges,
            *random_edges,
            (7, 7),
            *star_edges[:3],
        ],
    )


def test_components_without_broadcasts(spark, as_if_large):
    assert_components(spark, [*((99, leaf) for leaf in range(10, 60)), (3, 2), (2, 1)])


def test_components_of_empty_graph(spark):
    assert_components(spark, [])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_skewed_key_without_losing_rows(
    spark, as_if_large, set_conf, how
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (row_id, 0 if row_id < 400 else row_id % 7 or None) for row_id in range(600)
    ]
    names = {0: "hot", 1: "one", 2: "two", 99: "unused"}
    joined_df = attach(
        table(spark, "id long, key long", rows),
        table(spark, "key long, name string", names.items()),
        "key",
        ["id"],
        how,
    )
    actual = joined_df.select(
        "id", "name", F.spark_partition_id().alias("task")
    ).collect()
    expected = [
        (row_id, names.get(key))
        for row_id, key in rows
        if how == "left" or key in names
    ]
    assert sorted(row[:2] for row in actual) == expected
    assert len({row.task for row in actual if row.name == "hot"}) == 8


def test_generates_only_cross_component_pairs(spark, as_if_large):
    members = [(1, node, 0 if node < 40 else node - node % 2) for node in range(60)] + [
        (2, 100, 100),
        (2, 101, 100),
    ]
    pair_filter = (F.col("a.node") + F.col("b.node")) % 3 == 0
    pairs_df = generate_cross_component_pairs(
        table(spark, "bucket long, node long, component long", members), pair_filter
    )
    expected = [
        (a[1], b[1])
        for a, b in combinations(members[:60], 2)
        if a[2] != b[2] and (a[1] + b[1]) % 3 == 0
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == expected


def test_hub_is_most_central_node_across_buckets(spark):
    members_df = table(
        spark,
        "bucket long, node long, depth long",
        [(1, 5, 2), (1, 6, 3), (1, 7, 1), (2, 5, 2), (2, 8, 3)],
    )
    assert sorted(map(tuple, generate_hub_pairs(members_df, "depth").collect())) == [
        (6, 5),
        (7, 5),
        (8, 5),
    ]
