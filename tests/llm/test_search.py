"""Tests for the pivot index against a brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import search
from footfall.llm.search import HIGHEST_INNER_PRODUCTS_SQL, PivotIndex, quantize
from tests.compare import assert_equals_sql
from tests.costs import count_shuffled_rows
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df, collect_sorted_rows


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_search(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = (
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def make_clustered_vectors(count: int) -> list[list[int]]:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 6))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[rng.integers(12, size=count)] + rng.normal(0, 9, (count, 6))
    return points.astype(int).tolist()


VECTOR_DATASETS = {
    "clusters": make_clustered_vectors(600),
    "ties": np.random.default_rng(1).integers(-1, 2, (300, 3)).tolist(),
    "one hot vector": [[7, -7, 7, 0, 0, 0]] * 200 + make_clustered_vectors(100),
    "all lengths": [[n * (-1) ** n, 3, 10**9 + n][: n % 4] for n in range(90)],
    "fewer than k": [[1, 2], [-3, 4], [0, 0]],
}


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_search_matches_brute_force(spark, as_on_a_cluster, shape):
    rows = list(enumerate(VECTOR_DATASETS[shape], -7))
    rows += rows[:2]
    queries = [row for row in rows if row[0] % 7 == 0] + [
        (9999, [-900, 5, 5, 5, 5, 5, 5])
    ]
    index = PivotIndex(make_vectors_df(spark, rows), pivots=5, shard_size=70)
    result_df = index.search(make_vectors_df(spark, queries), k=5, block_size=16)
    assert collect_sorted_rows(result_df) == brute_force_search(rows, queries, 5)


def test_bounds_prune_most_shards(spark, monkeypatch):
    rows = list(enumerate(make_clustered_vectors(1200)))
    route_counts = []
    original_visit = PivotIndex._visit

    def visit_spy(index, routes_df, *args):
        route_counts.append(routes_df.count())
        return original_visit(index, routes_df, *args)

    monkeypatch.setattr(PivotIndex, "_visit", visit_spy)
    PivotIndex(make_vectors_df(spark, rows), pivots=40).search(
        make_vectors_df(spark, rows[:50]), k=5
    )
    assert sum(route_counts) < 50 * 40 / 4


def test_shard_is_replicated_only_as_needed_for_its_queries(spark, tmp_path):
    vectors_df = make_vectors_df(spark, enumerate(make_clustered_vectors(2400)))
    index = PivotIndex(vectors_df, pivots=40)
    queries_df = vectors_df.filter("vec_id % 10 = 0")

    def measure_shuffle(block_size: int) -> int:
        log_path = tmp_path / str(block_size)
        return count_shuffled_rows(
            spark,
            lambda: collect_sorted_rows(index.search(queries_df, 5, block_size)),
            log_path,
        )

    assert measure_shuffle(40) < 1.2 * measure_shuffle(4000)


def test_query_near_empty_pivot_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(
        search, "_centres", lambda *_: np.array([[-500.0, 0.0], [5.0, 5.0]])
    )
    rows = [(n, [n, 10 - n]) for n in range(10)]
    queries = [(99, [-500, 1])]
    result_df = PivotIndex(make_vectors_df(spark, rows)).search(
        make_vectors_df(spark, queries), k=3
    )
    assert collect_sorted_rows(result_df) == brute_force_search(rows, queries, 3)


def test_bounds_stop_annulus_expansion_early_within_shard(monkeypatch):
    angles = np.linspace(0, math.pi, 640)
    vectors = (10**5 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(int)
    radii = np.linalg.norm(vectors - vectors[0], axis=1)
    shard = pa.table(
        {"vec_id": np.arange(640), "vector": vectors.tolist(), "radius": radii}
    )
    query = shard.slice(205, 1).rename_columns({"vec_id": "query_id"})
    offer_calls = []
    original_offer = search._TopKScores.offer
    monkeypatch.setattr(
        search._TopKScores,
        "offer",
        lambda *args: (offer_calls.append(args), original_offer(*args)),
    )
    hits = search._expand_annuli(
        query.append_column("floor", [[-(2**62)]]), shard, 2, 10
    )
    assert {vec_id for _, vec_id in hits[0].as_py()} == {204, 206}
    assert len(offer_calls) <= 3


def test_finds_match_when_nearest_pivot_has_no_vectors(spark, monkeypatch):
    monkeypatch.setattr(search, "_centres", lambda *_: np.array([[0.0], [100.0]]))
    result_df = PivotIndex(make_vectors_df(spark, [(1, [2])])).search(
        make_vectors_df(spark, [(0, [99])]), 5
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 1, 198)]


def test_quantize_drops_invalid_embeddings(spark):
    embeddings = [
        [0.5, -0.001],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [],
    ]
    schema = "vec_id int, embedding array<float>"
    embeddings_df = make_df(spark, [*enumerate(embeddings), (None, [1.0])], schema)
    assert collect_sorted_rows(quantize(with_conflicting_columns(embeddings_df))) == [
        (0, [128, -1]),
        (5, []),
    ]


@pytest.mark.parametrize(("stored", "asked"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_empty_input_or_self_match_returns_no_rows(spark, stored, asked):
    index = PivotIndex(make_vectors_df(spark, [(0, [1, 2])] * stored))
    assert (
        collect_sorted_rows(
            index.search(make_vectors_df(spark, [(0, [1, 2])] * asked), 5)
        )
        == []
    )


def test_raises_when_scores_could_overflow(spark):
    large_norm_df = make_vectors_df(spark, [(0, [2**40]), (1, [2**40])])
    with pytest.raises(Exception, match="too long"):
        collect_sorted_rows(PivotIndex(large_norm_df).search(large_norm_df, 1))


def test_highest_inner_products_matches_reference_sql(spark, sample_dir):
    result_df = search.highest_inner_products(spark, sample_dir)
    assert_equals_sql(result_df, HIGHEST_INNER_PRODUCTS_SQL, sample_dir)
