"""Frequent itemsets and similarity joins over sets given as distinct (``owner``, ``item``) rows."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.grouping import count_by, summarize
from footfall.operators.lookup import lookup_join, get_num_shuffle_partitions
from footfall.scratch import Snapshot, materialize

_FINGERPRINT = (
    "struct(bit_xor(xxhash64(1, item)) AS high, bit_xor(xxhash64(2, item)) AS low)"
)

# Probability that a pair at the threshold shares no LSH band. It drops steeply as similarity rises.
FALSE_NEGATIVE_RATE = 1e-4

# Each set's bitmap consists of four 64-bit words, and each item flips one bit.
_BITMAP_WORD_INDICES = range(4)
_BITMAP_WORD_SQL = (
    "bit_xor(if(pmod(hash(item), 4) = {0}, shiftleft(1L, hash(0, item)), 0)) AS w{0}"
)
_BITMAP = f"struct({', '.join(map(_BITMAP_WORD_SQL.format, _BITMAP_WORD_INDICES))})"


def find_frequent_itemsets(
    memberships: DataFrame, min_support: float, min_owners: int
) -> DataFrame:
    """Find item pairs and triples that meet both ``min_support`` (a fraction) and ``min_owners``.

    Returns ``a``, ``b`` and ``c`` in order (``c`` null for a pair), ``owners`` and ``support``.

    Every subset of a frequent itemset is frequent (Apriori), so rare items are pruned first, leaving
    at most (mean size / ``min_support``) items in any set. Identical sets are merged with a count,
    each is split across tasks by prefix item, and triples are generated only from frequent pairs.
    """
    memberships = materialize(memberships)
    num_owners = memberships.select("owner").distinct().count()
    min_count = max(min_owners, math.ceil(Fraction(str(min_support)) * num_owners))

    def count_frequent(df: DataFrame, *item_cols: str) -> DataFrame:
        return summarize(df, item_cols, value="sum(value)").filter(
            f"value >= {min_count}"
        )

    frequent_items = count_by(memberships, "item").filter(f"value >= {min_count}")
    frequent_memberships = lookup_join(memberships, frequent_items, ["item"], "semi")
    sets = summarize(
        frequent_memberships, ["owner"], items="sort_array(collect_list(item))"
    )
    distinct_sets = count_by(sets.filter("size(items) > 1"), "items")
    exploded = distinct_sets.selectExpr(
        "posexplode(items) AS (at, a)", "items", "value"
    )
    exploded = exploded.selectExpr(
        "a", "slice(items, at + 2, size(items)) AS rest", "value"
    )
    suffixes = materialize(summarize(exploded, ["a", "rest"], value="sum(value)"))
    suffixes = suffixes.repartition(get_num_shuffle_partitions(suffixes), "a", "rest")

    pairs = materialize(
        count_frequent(
            suffixes.selectExpr("a", "explode(rest) AS b", "value"), "a", "b"
        )
    )
    extensions = Snapshot(
        summarize(pairs, [F.col("a").alias("last")], partners="collect_list(b)")
    )

    def extend_itemsets(df: DataFrame, last_col: str, next_col: str) -> DataFrame:
        joined = lookup_join(
            df.withColumn("last", F.col(last_col)), extensions, ["last"]
        )
        pruned = joined.withColumn("rest", F.array_intersect("rest", "partners")).drop(
            "partners"
        )
        return pruned.withColumn(next_col, F.explode("rest"))

    triples = count_frequent(
        extend_itemsets(extend_itemsets(suffixes, "a", "b"), "b", "c"), "a", "b", "c"
    )
    return triples.unionByName(pairs, allowMissingColumns=True).selectExpr(
        "a", "b", "c", "value AS owners", f"value / {num_owners}L AS support"
    )


def find_similar_sets(
    memberships: DataFrame, min_similarity: float, min_size: int
) -> DataFrame:
    """Find owner pairs whose sets meet ``min_size`` and the Jaccard threshold ``min_similarity``.

    Returns ``a`` < ``b`` with exact ``shared`` and ``similarity`` values. Identical sets are
    deduplicated by a 128-bit fingerprint before comparison, and their owner pairs are never missed.
    Any other pair is missed with probability at most ``FALSE_NEGATIVE_RATE``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"a similarity lies above 0 and up to 1, not at {min_similarity}"
        )
    memberships = materialize(memberships)
    sets = summarize(
        memberships, ["owner"], size="count(*)", set=_FINGERPRINT, bitmap=_BITMAP
    )
    owners = Snapshot(sets.filter(f"size >= {min_size:d}"))
    distinct_sets = Snapshot(
        summarize(
            owners.rows,
            ["set", "size", "bitmap"],
            owner="min(owner)",
            owners="count(*)",
        )
    )

    threshold = Fraction(str(min_similarity))
    items = materialize(
        lookup_join(memberships, distinct_sets, ["owner"]).select(
            "set", "size", "bitmap", "item"
        )
    )
    similar_pairs = materialize(
        _verify_candidates(_find_candidate_pairs(items, threshold), items, threshold)
    )
    identical_pairs = distinct_sets.rows.filter("owners > 1").selectExpr(
        "set", "set", "size", "1D"
    )
    return _expand_to_owner_pairs(similar_pairs.union(identical_pairs), owners)


def _compute_lsh_bands(items: DataFrame, threshold: float) -> DataFrame:
    """Compute each set's LSH ``band`` keys: hashes of a few MinHashes, likely shared by similar sets.

    See Broder, "On the resemblance and containment of documents", 1997.
    """
    # Use the most hashes that still give a pair at the threshold a 10% collision chance per band.
    hashes_per_band = max((n for n in range(1, 9) if threshold**n >= 0.1), default=1)
    num_bands = next(
        n
        for n in count(1)
        if (1 - threshold**hashes_per_band) ** n <= FALSE_NEGATIVE_RATE
    )
    # Co-locate each set's items in few partitions so per-band rows are aggregated before the shuffle.
    partitioned = items.repartition(
        "set", F.expr("pmod(xxhash64(item), size div 100000 + 1)")
    )
    minhashes_sql = ", ".join(
        f"min(xxhash64(number, {n}, item))" for n in range(hashes_per_band)
    )
    return summarize(
        partitioned.withColumn(
            "number", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
        ),
        ["set", "size", "bitmap", "number"],
        band=f"xxhash64({minhashes_sql})",
    ).drop("number")


def _find_candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs (``set``, ``other``) with the sum of their ``sizes``.

    Only sets that share a band are compared, however frequent their items are. The Hamming distance
    between two bitmaps is a lower bound on the number of differing items, which rejects most false
    positives inside the join (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    # The intersection of two similar sets is at least p / (p + q) of the sum of their sizes.
    p, q = threshold.as_integer_ratio()
    bands = materialize(_compute_lsh_bands(items, float(threshold)))
    smaller, larger = (
        bands.selectExpr("band", f"struct(set, size, bitmap) AS {alias}")
        for alias in "ab"
    )
    hamming_distance_sql = " + ".join(
        f"bit_count(a.bitmap.w{word} ^ b.bitmap.w{word})"
        for word in _BITMAP_WORD_INDICES
    )
    candidates = lookup_join(
        smaller.repartition(get_num_shuffle_partitions(items), "a"), larger, ["band"]
    ).filter(
        f"""(a.size, a.set) < (b.size, b.set)
            AND a.size * {q} >= b.size * {p}
            AND ({hamming_distance_sql}) * {p + q} <= (a.size + b.size) * {q - p}"""
    )
    return candidates.selectExpr(
        "a.set", "b.set AS other", "a.size + b.size AS sizes"
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep pairs meeting ``threshold``, with ``shared`` and ``similarity``. No set is collected."""
    p, q = threshold.as_integer_ratio()
    candidate_items = lookup_join(items.select("set", "item"), candidates, ["set"])
    shared_items = candidate_items.join(
        items.selectExpr("set AS other", "item"), ["other", "item"], "semi"
    )
    overlaps = summarize(shared_items, candidates.columns, shared="count(*)")
    return overlaps.filter(f"shared * {p + q} >= sizes * {p}").selectExpr(
        "set", "other", "shared", "shared / (sizes - shared) AS similarity"
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: Snapshot) -> DataFrame:
    with_owner_a = lookup_join(set_pairs, owners, ["set"]).selectExpr(
        "owner AS a", "set = other AS equal", "other AS set", "shared", "similarity"
    )
    # One set may have a large share of the owners, so spread pair generation across many tasks.
    partitioned = with_owner_a.repartition(
        get_num_shuffle_partitions(with_owner_a), "a", "set"
    )
    pairs = lookup_join(partitioned, owners, ["set"]).filter("NOT equal OR a < owner")
    return pairs.selectExpr(
        "least(a, owner) AS a", "greatest(a, owner) AS b", "shared", "similarity"
    )
