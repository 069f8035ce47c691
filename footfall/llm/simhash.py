"""Near-duplicate detection using SimHash and an inverted index keyed by (position, byte).

Two 64-bit fingerprints within Hamming distance d share at least 8 - d of their 8 bytes, so they
appear together in at least one posting list. Within each list, pairs that share fewer than 8 - d
bytes are filtered out and the rest are verified by exact Hamming distance. Rather than emitting
all pairs, a list emits one edge per member, to the smallest fingerprint in its component.

Fingerprints are deduplicated before indexing. A list that is too large for a task is intersected
with the lists of a later position, and lists still oversized after 8 - d positions are split into
tiles. Neither step loses a match.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from footfall.llm import datasets
from footfall.llm.batches import equal_key_slices, map_texts
from footfall.operators.graph import connected_components
from footfall.operators.grouping import summarize
from footfall.operators.lookup import lookup_join, get_num_shuffle_partitions
from footfall.scratch import Snapshot, materialize

FINGERPRINT_BYTES = 8
SEED = 42

_SHINGLES_PER_CHUNK = 1 << 15
_PAIRS_PER_CHUNK = 1 << 15
_POSTINGS_PER_GROUP = 1 << 16


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half the XXH64 hashes of the word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each
    time. Text shorter than ``shingle_words`` words is one shingle. Null or blank text hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        packed = b"".join(_compute_fingerprint(text, shingle_words) for text in encoded)
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(text, compute_fingerprints, "long")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, where edges join
    fingerprints at most ``max_distance`` bits apart. Null and empty texts count as duplicates of
    each other. Duplicate rows are preserved, and a shared id alone does not connect rows.
    ``component_id`` is null only if all ids in the component are null. Empty input gives empty
    output, and other columns are ignored.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select("doc_id", fingerprint))
    min_ids = _min_per_component(fingerprints, F.col("doc_id"), max_distance)
    joined = lookup_join(fingerprints, min_ids, ["fingerprint"])
    return joined.selectExpr("doc_id", "fingerprint", "least AS component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    Keeps the smallest ``doc_id`` (nulls last), breaking ties by a hash of the text. The choice
    among rows with the same id and text is arbitrary. ``documents`` is read twice.
    """
    sort_key = F.struct(
        F.isnull("doc_id").alias("last"), "doc_id", F.xxhash64("text").alias("tie")
    )
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(sort_key.alias("identity"), fingerprint)
    )
    canonical_keys = (
        _min_per_component(fingerprints, F.col("identity"), max_distance)
        .select("least")
        .distinct()
    )
    # Materialized fields are all nullable. An implicit cast in the join would reshuffle the texts.
    join_key = sort_key.cast(canonical_keys.schema["least"].dataType)
    keyed_rows = documents.select(join_key.alias("least"), F.struct("*").alias("row"))
    return (
        keyed_rows.dropDuplicates(["least"])
        .join(canonical_keys, "least")
        .select("row.*")
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, max_list_size: int = 4096
) -> DataFrame:
    """Return edges (``source``, ``target``) that connect near-duplicate ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance`` would.
    A task compares at most ``2 * max_list_size`` fingerprints with each other at a time.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"shared bytes prove distances from 0 to 7 only, not {max_distance}"
        )
    postings = _build_posting_lists(distinct_fingerprints, max_distance, max_list_size)
    num_groups = max(
        postings.count() // _POSTINGS_PER_GROUP,
        8 * get_num_shuffle_partitions(postings),
    )

    def build_edges(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("list")
        fingerprints = entries["fingerprint"].to_numpy()
        posting_lists = (
            fingerprints[run] for run in equal_key_slices(entries["list"].to_numpy())
        )
        edges = [
            _link_posting_list(np.sort(members), max_distance)
            for members in posting_lists
            if len(members) > 1
        ]
        source, target = np.hstack([np.empty((2, 0), np.int64), *edges])
        return pa.table({"source": source, "target": target})

    bucketed = postings.withColumn("group", F.pmod("list", F.lit(num_groups)))
    return bucketed.groupBy("group").applyInArrow(
        build_edges, "source long, target long"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    hash_bytes = (
        np.fromiter(hashes, np.uint64).view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
    )
    bit_counts = np.zeros(8 * FINGERPRINT_BYTES, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLES_PER_CHUNK])
        bit_counts += bits.reshape(-1, len(bit_counts)).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hash_bytes)).tobytes()


def _min_per_component(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its component's minimum ``value`` as ``least``."""
    distinct = materialize(summarize(fingerprints, ["fingerprint"], least=F.min(value)))
    components = connected_components(link_fingerprints(distinct, max_distance))
    members = materialize(
        distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    component_mins = summarize(members, ["component"], leader="min(least)")
    member_mins = lookup_join(members, component_mins, ["component"]).select(
        "fingerprint", "leader"
    )
    joined = distinct.join(member_mins, "fingerprint", "left")
    return joined.selectExpr("fingerprint", "coalesce(leader, least) AS least")


def _build_posting_lists(
    distinct_fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> DataFrame:
    """Build postings (``list``, ``fingerprint``) so every matching pair shares a bounded-size list.

    A list holds the fingerprints with the same ``bytes`` under a ``mask``. A matching pair's first
    shared byte is at position ``max_distance`` at the latest, its second one later, and so on.
    """
    entries = distinct_fingerprints.selectExpr(
        "fingerprint", "-1 AS position", "0L AS mask"
    )
    key_cols, posting_dfs = ["mask", "bytes"], []
    for num_shared in range(FINGERPRINT_BYTES - max_distance):
        positions = (
            f"explode(sequence(position + 1, {max_distance + num_shared})) AS position"
        )
        entries = (
            entries.selectExpr("fingerprint", "mask", positions)
            .withColumn("mask", F.expr("mask | shiftleft(255L, 8 * position)"))
            .withColumn("bytes", F.expr("fingerprint & mask"))
        )
        oversized = Snapshot(
            summarize(entries, key_cols, size="count(*)").filter(
                f"size > {max_list_size:d}"
            )
        )
        within_limit = lookup_join(entries, oversized, key_cols, "anti")
        posting_dfs.append(
            within_limit.select(F.xxhash64(*key_cols).alias("list"), "fingerprint")
        )
        if oversized.rows.isEmpty():
            break
        entries = materialize(lookup_join(entries, oversized, key_cols))
    else:
        posting_dfs.append(_tile_posting_lists(entries, max_list_size))
    return reduce(DataFrame.union, posting_dfs)


def _tile_posting_lists(entries: DataFrame, max_list_size: int) -> DataFrame:
    """Hash-partition each posting list into blocks and emit one list per pair of blocks."""
    num_blocks = f"(size div {max_list_size:d} + 1)"
    block_pairs = entries.selectExpr(
        "*",
        f"pmod(xxhash64(fingerprint), {num_blocks}) AS own",
        f"explode(sequence(0L, {num_blocks} - 1)) AS other",
    )
    tile_id = "xxhash64(mask, bytes, least(own, other), greatest(own, other)) AS list"
    return block_pairs.filter("own != other").selectExpr(tile_id, "fingerprint")


def _link_posting_list(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Link each of the sorted ``members`` to the smallest one in its component within the list."""
    bits = members.view(np.uint64)
    roots = np.arange(len(members))
    chunk_size = max(_PAIRS_PER_CHUNK // len(members), 1)
    for start in range(0, len(members), chunk_size):
        differences = (bits[start : start + chunk_size, None] ^ bits[start:]).ravel()
        shared_bytes = np.bitwise_count(
            (differences.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(shared_bytes >= FINGERPRINT_BYTES - max_distance)
        verified = candidates[np.bitwise_count(differences[candidates]) <= max_distance]
        left, right = np.divmod(verified, len(members) - start)
        roots = _union_pairs(roots, left + start, right + start)
    return np.stack([members, members[roots]])[:, members != members[roots]]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the pairs by union-find and return ``roots``, the smallest member of each one's set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and group (Hamming distance up to 4)."""
    groups = near_duplicate_groups(datasets.documents(spark, data_dir), 4, 4)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
