"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot p and its distance to it (Jagadish et al., "iDistance",
2005). The index is sorted by this key and split into shards, and each shard into annuli. By the
triangle inequality, the distance from a query q to an annulus is at least the gap between d(q, p)
and the annulus's radius range. Since 2 q.x = |q|^2 + |x|^2 - d(q, x)^2, this gives an upper bound
on every score in the annulus.

A query first searches its home shard, the one closest to its own key. The k-th score found there
is the threshold for pruning other shards. Within a shard, annuli are scanned outwards and then
inwards, skipping those whose bound is below the threshold. Pruning efficiency depends on how
clustered the vectors are, but results are always exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import datasets
from footfall.llm.batches import lengths_to_offsets
from footfall.llm.sampling import bounded_sample
from footfall.operators.grouping import summarize
from footfall.operators.lookup import lookup_join
from footfall.operators.ordering import top_k
from footfall.scratch import Snapshot, materialize

ANNULI_PER_SHARD = 32
SAMPLE_PER_PIVOT = 64

_NO_SCORE = -np.iinfo(np.int64).max
# Relative tolerance used to widen bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-6
_SEARCH_RESULT_SCHEMA = (
    "query long, query_id long, vector array<long>, shard long, hits array<array<long>>"
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning ``vec_id`` and ``vector``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


class PivotIndex:
    """A pivot-distance index over ``vectors`` (``vec_id``, ``vector``) produced by ``quantize``.

    Pivots are k-means centroids fitted on a sample of ``SAMPLE_PER_PIVOT`` vectors per pivot. A
    shard holds at most ``shard_size`` vectors, even when there are many duplicates.
    """

    def __init__(self, vectors: DataFrame, pivots: int = 64, shard_size: int = 16384):
        vectors = vectors.select("vec_id", "vector")
        sample = bounded_sample(vectors, pivots * SAMPLE_PER_PIVOT, "vec_id").toArrow()
        self._pivots = _centres(
            _to_padded_matrix(sample["vector"].combine_chunks()), pivots
        )
        self._annulus_size = math.ceil(shard_size / ANNULI_PER_SHARD)

        nearest_pivot_cols = {
            "pivot": F.expr("array_position(distances, array_min(distances)) - 1").cast(
                "int"
            ),
            "radius": F.array_min("distances"),
        }
        keyed_snapshot = Snapshot(
            self._with_distances(vectors)
            .withColumns(nearest_pivot_cols)
            .drop("distances")
        )
        sort_keys = ("pivot", "radius", "vec_id")
        sorted_df = keyed_snapshot.rows.repartitionByRange(
            *sort_keys
        ).sortWithinPartitions(*sort_keys)
        shard_expr = f"monotonically_increasing_id() div {shard_size:d} * {pivots:d} + pivot AS shard"
        self._entries = materialize(sorted_df.selectExpr("*", shard_expr))
        keyed_snapshot.discard()
        self._shards = Snapshot(
            summarize(
                self._entries,
                ["pivot", "shard"],
                inner="min(radius)",
                outer="max(radius)",
                longest=F.max(_squared_norm("vector")),
            )
        )
        self._occupied = [
            row.pivot for row in self._shards.rows[["pivot"]].distinct().collect()
        ]

    def search(self, queries: DataFrame, k: int, block_size: int = 4096) -> DataFrame:
        """Find up to ``k`` vectors with the highest inner product for each row of ``queries``.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id.
        Vectors with the query's own ``vec_id`` are excluded. Duplicate vectors count as separate
        matches, and duplicate queries each get their own results. Shorter vectors are zero-padded.
        The search fails if scores could overflow 64 bits.

        Neither side is broadcast: a task processes one shard with up to about ``block_size``
        queries, and a shard is replicated only once per block of queries routed to it.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        query_key_expr = "monotonically_increasing_id() AS query"
        keyed_queries_df = materialize(
            queries.selectExpr(query_key_expr, "vec_id AS query_id", "vector")
        )

        home_routes_df = materialize(
            self._homes(keyed_queries_df).withColumn("floor", F.lit(_NO_SCORE))
        )
        home_results_df = materialize(self._visit(home_routes_df, k, block_size))

        threshold_expr = f"coalesce(get(hits, {k - 1:d})[0], {_NO_SCORE}) AS floor"
        thresholds_df = home_results_df.selectExpr(
            "query", "query_id", "vector", "shard AS home", threshold_expr
        )
        remaining_routes_df = self._routes(self._legs(thresholds_df)).filter(
            "shard != home AND bound >= floor"
        )
        results_df = home_results_df.union(
            self._visit(remaining_routes_df, k, block_size)
        )
        hits_df = results_df.select(
            "query", "query_id", F.explode("hits").alias("hit")
        ).selectExpr("query", "query_id", "hit[0] AS score", "hit[1] AS vec_id")
        top_k_df = top_k(hits_df, k, ["query"], [F.desc("score"), "vec_id"])
        return top_k_df.select("query_id", "rank", "vec_id", "score")

    def _with_distances(self, vectors: DataFrame) -> DataFrame:
        """Add a ``distances`` column with each vector's distance to every pivot."""
        pivots = self._pivots

        def compute_distances(batch: pa.Array) -> pa.Array:
            distances = _pivot_distances(_to_padded_matrix(batch), pivots)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(pivots)
            return pa.ListArray.from_arrays(offsets, distances.ravel())

        return vectors.withColumn(
            "distances", F.arrow_udf(compute_distances, "array<double>")("vector")
        )

    def _legs(self, queries: DataFrame) -> DataFrame:
        """Explode each query into one row per ``pivot``, with the distance as ``radius``.

        ``nearest`` is the distance to the closest pivot that has indexed vectors.
        """
        occupied_pivots = F.lit(self._occupied).cast("array<int>")
        metric_cols = {
            "length": _squared_norm("vector"),
            "nearest": F.array_min(
                F.transform(occupied_pivots, lambda pivot: F.get("distances", pivot))
            ),
        }
        distances_df = self._with_distances(queries).withColumns(metric_cols)
        query_pivots_df = distances_df.select(
            "*", F.posexplode("distances").alias("pivot", "radius")
        )
        return query_pivots_df.drop("distances")

    def _homes(self, queries: DataFrame) -> DataFrame:
        """Route each query to its home shard, ranking only the shards of the nearest pivot."""
        candidate_routes_df = self._routes(
            self._legs(queries).filter("radius = nearest")
        )
        return top_k(candidate_routes_df, 1, ["query"], ["gap", "shard"])

    def _routes(self, query_pivots: DataFrame) -> DataFrame:
        """Join query-pivot pairs to shards, adding the radial ``gap`` and score upper ``bound``."""
        routes_df = lookup_join(query_pivots, self._shards, ["pivot"])
        gaps_df = routes_df.withColumn(
            "gap", F.expr("greatest(inner - radius, radius - outer, 0)")
        )
        columns = map(F.col, ("length", "longest", "gap", "radius"))
        return gaps_df.withColumn("bound", _score_upper_bound(*columns))

    def _visit(self, routes: DataFrame, k: int, block_size: int) -> DataFrame:
        """Search each route's shard for the top ``hits`` [score, id] scoring at least ``floor``."""
        annulus_size = self._annulus_size
        group_keys = ["shard", "block"]
        query_cols = ("query", "query_id", "vector", "shard", "radius", "floor")
        block_counts = Snapshot(
            summarize(routes, ["shard"], blocks=f"ceil(count(*) / {block_size:d})")
        )
        probes_df = lookup_join(
            routes.select(*query_cols), block_counts, ["shard"]
        ).selectExpr(*query_cols, "pmod(xxhash64(query), blocks) AS block")
        replicated_df = lookup_join(self._entries, block_counts, ["shard"]).selectExpr(
            "vec_id",
            "vector",
            "radius",
            "shard",
            "explode(sequence(0L, blocks - 1)) AS block",
        )

        def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            hits = _expand_annuli(queries, shard.sort_by("radius"), k, annulus_size)
            return queries.select(query_cols[:4]).append_column("hits", hits)

        return (
            probes_df.groupBy(*group_keys)
            .cogroup(replicated_df.groupBy(*group_keys))
            .applyInArrow(search_shard, _SEARCH_RESULT_SCHEMA)
        )


class _TopKScores:
    """The running top ``k`` scores for each query, and the minimum score a candidate must reach."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self.floors = thresholds.copy()
        self._scores = np.full((len(thresholds), k), _NO_SCORE)
        self._ids = np.zeros_like(self._scores)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge one row of ``scores`` per query into the top k. ``ids`` must be ascending."""
        k = self._scores.shape[1]
        rows = np.arange(len(queries))
        candidate_scores = [self._scores[queries]]
        candidate_ids = [self._ids[queries]]
        for _ in range(min(k, len(ids))):
            best_indices = scores.argmax(axis=1)
            candidate_scores.append(scores[rows, best_indices])
            candidate_ids.append(ids[best_indices])
            scores[rows, best_indices] = _NO_SCORE
        candidate_scores = np.column_stack(candidate_scores)
        candidate_ids = np.column_stack(candidate_ids)
        order = np.lexsort((candidate_ids, -candidate_scores))[:, :k]
        self._scores[queries] = np.take_along_axis(candidate_scores, order, axis=1)
        self._ids[queries] = np.take_along_axis(candidate_ids, order, axis=1)
        self.floors[queries] = np.maximum(
            self.floors[queries], self._scores[queries, -1]
        )

    def hits(self) -> pa.Array:
        """Return each query's [score, id] pairs in descending score order."""
        keep_mask = (self._scores > _NO_SCORE) & (self._scores >= self.floors[:, None])
        flat = np.column_stack([self._scores[keep_mask], self._ids[keep_mask]]).ravel()
        pairs = pa.ListArray.from_arrays(
            np.arange(0, len(flat) + 1, 2, dtype=np.int32), flat
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask.sum(axis=1)).astype(np.int32), pairs
        )


def _expand_annuli(
    queries: pa.Table, shard: pa.Table, k: int, annulus_size: int
) -> pa.Array:
    query_vectors, shard_vectors = (
        _to_padded_matrix(table["vector"].combine_chunks())
        for table in (queries, shard)
    )
    query_sq_norms, shard_sq_norms = (
        np.square(m, dtype=float).sum(axis=1) for m in (query_vectors, shard_vectors)
    )
    query_ids = queries["query_id"].to_numpy()
    query_radii = queries["radius"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    radii = shard["radius"].to_numpy()
    num_dims = min(query_vectors.shape[1], shard_vectors.shape[1])
    exact_dtype = _select_exact_dtype(
        math.sqrt(query_sq_norms.max() * shard_sq_norms.max())
    )
    query_vectors, shard_vectors = query_vectors[:, :num_dims].astype(
        exact_dtype
    ), shard_vectors[:, :num_dims].astype(exact_dtype)

    top_scores = _TopKScores(queries["floor"].to_numpy(), k)
    annuli = np.split(np.arange(len(ids)), range(annulus_size, len(ids), annulus_size))
    for is_outward, ordered_annuli in ((True, annuli), (False, annuli[::-1])):
        for annulus in ordered_annuli:
            inner, outer = radii[annulus[[0, -1]]]
            gaps = np.maximum(inner - query_radii, query_radii - outer).clip(0)
            bounds = _score_upper_bound(
                query_sq_norms, shard_sq_norms[annulus].max(), gaps, query_radii
            )
            active_queries = np.flatnonzero(
                ((query_radii <= outer) == is_outward) & (bounds >= top_scores.floors)
            )
            if len(active_queries):
                id_order = annulus[np.argsort(ids[annulus])]
                scores = (
                    query_vectors[active_queries] @ shard_vectors[id_order].T
                ).astype(np.int64)
                scores[query_ids[active_queries, None] == ids[id_order]] = _NO_SCORE
                top_scores.offer(active_queries, scores, ids[id_order])
    return top_scores.hits()


def _score_upper_bound(length, longest, gap, radius):
    """Return an upper bound on the inner product, for NumPy arrays or Spark columns.

    ``length`` is the query's squared norm and ``longest`` is the largest candidate squared norm.
    """
    return (length + longest - gap * gap) / 2 + _TOLERANCE * (
        length + longest + radius * radius
    )


def _select_exact_dtype(max_score: float) -> type:
    """Return the fastest dtype that computes all inner products without rounding."""
    if max_score >= 2**63 * (1 - _TOLERANCE):
        raise OverflowError(
            "the vectors are too long for 64-bit scores; choose a smaller scale"
        )
    return np.float64 if max_score < 2**52 else np.int64


def _squared_norm(vector: str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    points, num_dims = points.astype(float), min(points.shape[1], pivots.shape[1])
    sq_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(pivots).sum(
        axis=1
    )
    return np.sqrt(
        (sq_norm_sums - 2 * points[:, :num_dims] @ pivots[:, :num_dims].T).clip(0)
    )


def _centres(
    sample: np.ndarray, num_clusters: int, num_iterations: int = 10
) -> np.ndarray:
    """Return up to ``num_clusters`` k-means centroids, or the origin if the sample is empty."""
    if not sample.size:
        return np.zeros((1, 0))
    points = np.unique(sample, axis=0).astype(float)
    centroids = np.random.default_rng(0).permutation(points)[:num_clusters]
    for _ in range(num_iterations):
        assignments = _pivot_distances(points, centroids).argmin(axis=1)
        centroids = np.stack(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids


HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id != q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches among all vectors for each vector whose id is divisible by 50."""
    vectors_df = quantize(datasets.embeddings(spark, data_dir))
    return PivotIndex(vectors_df).search(vectors_df.filter("vec_id % 50 = 0"), k=5)
