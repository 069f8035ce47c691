"""Tests for the shared operators against brute-force references and on skewed data."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators import graph
from footfall.operators.lookup import lookup_join
from footfall.operators.ordering import number_rows, running_totals, top_k
from footfall.operators.sets import (
    _compute_lsh_bands,
    find_frequent_itemsets,
    find_similar_sets,
)
from tests.samples import make_df, in_order, collect_sorted_rows, settings

EDGES_SCHEMA = "source string, target string"


@pytest.fixture
def skewed(spark):
    """3,000 rows, 2,700 of them with the key 0 and a few with a null key."""
    key_expr = "CASE WHEN id % 10 > 0 THEN 0 WHEN id % 70 > 0 THEN id % 7 END AS key"
    return spark.range(3000, numPartitions=3).selectExpr(
        "id", key_expr, "id * 7 % 100 AS amount"
    )


def largest_task_share(df):
    sizes = Counter(
        partition_id
        for partition_id, *_ in collect_sorted_rows(
            df.select(F.spark_partition_id(), "*")
        )
    )
    return max(sizes.values()) / sizes.total()


def make_set_members_df(spark, sets):
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    return make_df(spark, rows, "owner int, item int")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_on_a_cluster, how):
    lookup_rows = [(0, "a"), (0, "b"), (2, "c"), (9, "d"), (None, "e")]
    lookup_df = make_df(spark, lookup_rows, "key int, name string")
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_hot_key_is_spread_across_partitions(spark, skewed, as_on_a_cluster):
    lookup_df = make_df(spark, [(0, "a")], "key long, name string")
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) >= 0.9
    assert largest_task_share(lookup_join(skewed, lookup_df, ["key"], "left")) < 0.4
    assert largest_task_share(number_rows(skewed, ["key"], ["id"])) < 0.4


def test_duplicate_rows_are_spread_across_partitions(spark, as_on_a_cluster):
    duplicates_df = spark.range(3000, numPartitions=30).selectExpr("id div 3000 AS key")
    lookup_df = make_df(spark, [(0, "a")], "key long, name string")
    assert largest_task_share(lookup_join(duplicates_df, lookup_df, ["key"])) < 0.5


def test_ranks_and_positions_match_window_functions(skewed, as_on_a_cluster):
    expected_df = skewed.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY amount DESC, id) AS rank",
        "row_number() OVER (ORDER BY key, amount DESC, id) AS position",
    )
    assert collect_sorted_rows(
        number_rows(skewed, ["key"], [F.desc("amount"), "id"])
    ) == collect_sorted_rows(expected_df)


def test_running_totals_match_window_functions(skewed, as_on_a_cluster):
    expected_df = skewed.selectExpr(
        "id",
        "sum(id) OVER (PARTITION BY key ORDER BY amount) AS id_so_far",
        "sum(id) OVER (PARTITION BY key) AS id_in_all",
    )
    actual_df = running_totals(skewed, ["id"], ["key"], ["amount"])
    assert collect_sorted_rows(
        actual_df.select(*expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_top_k_is_unchanged_above_window_group_limit_threshold(spark, skewed):
    expected = collect_sorted_rows(top_k(skewed, 50, ["key"], ["amount", "id"]))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        assert (
            collect_sorted_rows(top_k(skewed, 50, ["key"], ["amount", "id"]))
            == expected
        )


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(1)
    sets = {owner: set(rng.sample(range(9), rng.randint(1, 6))) for owner in range(199)}
    sets[199] = set(range(60))
    counts = Counter(
        itemset
        for items in sets.values()
        for size in (2, 3)
        for itemset in combinations(sorted(items), size)
    )
    expected = [
        (*(*itemset, None)[:3], n, n / 200) for itemset, n in counts.items() if n >= 14
    ]
    assert collect_sorted_rows(
        find_frequent_itemsets(make_set_members_df(spark, sets), 0.07, 3)
    ) == in_order(expected)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1])
def test_similar_sets_match_all_pairs_jaccard(spark, threshold):
    rng = Random(2)
    sets = {
        owner: {0, *rng.sample(range(12), rng.randint(2, 11))} for owner in range(60)
    }
    sets |= {owner: {*range(7), 100 + owner // 2} for owner in range(60, 70)}
    eligible = {owner: items for owner, items in sets.items() if len(items) >= 5}
    scored_pairs = (
        (
            a,
            b,
            len(eligible[a] & eligible[b]),
            len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b]),
        )
        for a, b in combinations(eligible, 2)
    )
    expected = [pair for pair in scored_pairs if pair[-1] >= threshold]
    assert (
        collect_sorted_rows(
            find_similar_sets(make_set_members_df(spark, sets), threshold, 5)
        )
        == expected
    )


def test_dissimilar_sets_from_small_vocabulary_rarely_share_lsh_buckets(spark):
    rng = Random(5)
    sets = {owner: rng.sample(range(100), 12) for owner in range(400)}
    items_df = make_set_members_df(spark, sets).selectExpr(
        "owner AS set", "12 AS size", "0 AS bitmap", "item"
    )
    bucket_sizes = [
        size
        for _, size in collect_sorted_rows(
            _compute_lsh_bands(items_df, 0.6).groupBy("band").count()
        )
    ]
    assert sum(size * (size - 1) for size in bucket_sizes) < 0.02 * len(sets) * (
        len(sets) - 1
    )


def exact_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(source), nodes.index(target)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def test_page_rank_is_within_tolerance_with_dangling_nodes_and_spider_traps(spark):
    rng = Random(3)
    pairs = {(f"p{rng.randrange(30)}", f"p{rng.randrange(40)}") for _ in range(90)}
    edges = [(*pair, rng.choice([1, 2, 500])) for pair in sorted(pairs)]
    edges += [("p0", "trap", 9), ("trap", "", 1), ("", "trap", 1)]
    ranks_df = graph.page_rank(make_df(spark, edges, f"{EDGES_SCHEMA}, weight long"))
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(
        exact_page_rank(edges), rel=0.001
    )


def test_page_rank_converges_by_first_snapshot_with_mostly_dangling_nodes(
    spark, monkeypatch
):
    calls = []
    original_follow = graph.Edges.follow
    monkeypatch.setattr(
        graph.Edges, "follow", lambda *args: calls.append(1) or original_follow(*args)
    )
    edges = [("home", f"p{n}", 1) for n in range(500)]
    ranks_df = graph.page_rank(make_df(spark, edges, f"{EDGES_SCHEMA}, weight long"))
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(
        exact_page_rank(edges), rel=0.001
    )
    assert len(calls) == graph.STEPS_PER_SNAPSHOT


def test_splitting_hubs_does_not_change_results(spark, as_on_a_cluster):
    edges = [("hub", f"p{n}", n + 1) for n in range(20)] + [
        ("p1", "end", 1),
        ("p2", "end", 1),
    ]
    edges_df = make_df(spark, edges, f"{EDGES_SCHEMA}, weight long")
    assert dict(collect_sorted_rows(graph.page_rank(edges_df))) == pytest.approx(
        exact_page_rank(edges), rel=0.001
    )
    expected_paths = [
        ("end", 2, "p1"),
        ("hub", 0, None),
        *((f"p{n}", 1, "hub") for n in range(20)),
    ]
    assert collect_sorted_rows(graph.shortest_paths(edges_df, "hub")) == in_order(
        expected_paths
    )


def test_shortest_paths_match_reference_bfs(spark):
    rng = Random(5)
    id_pairs = {(n, max(n + rng.choice([-30, -9, 1, 2]), 0)) for n in [*range(60)] * 6}
    edges = [(f"p{source}", f"p{target}") for source, target in id_pairs]
    expected_paths = {"p0": (0, None)}
    for depth in range(60):
        for source, target in sorted(edges):
            if source in expected_paths and expected_paths[source][0] == depth:
                expected_paths.setdefault(target, (depth + 1, source))
    assert (
        max(depth for depth, _ in expected_paths.values())
        > 2 * graph.STEPS_PER_SNAPSHOT
    )
    paths_df = graph.shortest_paths(make_df(spark, edges, EDGES_SCHEMA), "p0")
    assert collect_sorted_rows(paths_df) == in_order(
        (node, *path) for node, path in expected_paths.items()
    )


def test_connected_components_handle_long_chains(spark):
    chain = [f"c{n}" for n in Random(4).sample(range(300), 300)]
    star = [f"s{n}" for n in range(50)]
    edges = [
        *pairwise(chain),
        *((star[0], spoke) for spoke in star),
        ("alone", "alone"),
    ]
    components = {}
    for node, component in collect_sorted_rows(
        graph.connected_components(make_df(spark, edges, EDGES_SCHEMA))
    ):
        components.setdefault(component, set()).add(node)
    assert sorted(components.values(), key=len) == [set(star), set(chain)]
