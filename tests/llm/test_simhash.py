"""Tests for SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from footfall.llm import datasets
from footfall.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    near_duplicates,
    simhash,
)
from tests.llm.corpus import make_documents_df, prose, evaluate_column
from tests.samples import make_df, collect_sorted_rows

LONG_TEXT = prose("long", 3000)
EDGE_CASE_ROWS = [
    (9, LONG_TEXT),
    (8, f"{LONG_TEXT} extra"),
    (7, "alone"),
    (7, "alone"),
    (6, None),
    (5, " \n"),
]
EDGE_CASE_ROWS += [(None, LONG_TEXT), (None, "no id"), (7, "same id, other text")]


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    majority_bits = (2 * column.count("1") > len(hashes) for column in zip(*hashes))
    return sum(is_set << 63 - position for position, is_set in enumerate(majority_bits))


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return set(components.values())


def find_pairs_within_distance(fingerprints, max_distance):
    return (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def test_simhash_matches_python_reference(spark):
    texts = [
        None,
        "",
        "\t\x0b",
        "One",
        "a b c",
        "A\rb\x0cc  d",
        "a b c d e",
        "É é\xa0x\x1cy z w",
    ]
    texts += ["again " * 70_000, prose(0, 40_000)]
    assert evaluate_column(spark, texts, simhash("text")) == [
        signed(reference_simhash(t)) for t in texts
    ]


@pytest.mark.parametrize(
    ("distance", "list_size"), [(4, 4096), (4, 12), (0, 2), (7, 40)]
)
def test_connected_components_match_brute_force(
    spark, as_on_a_cluster, distance, list_size
):
    rng, fingerprints = Random(distance), {0, 2**64 - 1}
    for _ in range(25):
        bits = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(bits)
            for byte_index in rng.sample(
                range(8), min(rng.randint(distance, distance + 1), 8)
            ):
                bits ^= 1 << 8 * byte_index + rng.randrange(8)
    # These share six bytes, so no further byte position splits their bucket and it must be tiled.
    fingerprints |= {0xABCD << 48 | rng.getrandbits(16) for _ in range(45)}
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = make_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(link_fingerprints(fingerprints_df, distance, list_size))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_rejects_hamming_distance_too_large_for_byte_blocking(spark):
    with pytest.raises(ValueError, match="from 0 to 7"):
        link_fingerprints(spark.range(1).toDF("fingerprint"), 8)


def test_assigns_groups_to_edge_case_rows(spark, as_on_a_cluster):
    groups_df = near_duplicate_groups(make_documents_df(spark, EDGE_CASE_ROWS)).drop(
        "fingerprint"
    )
    expected = [(None, None), (None, 8), (5, 5), (6, 5), *[(7, 7)] * 3, (8, 8), (9, 8)]
    assert collect_sorted_rows(groups_df) == expected


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        make_documents_df(spark, [EDGE_CASE_ROWS[n] for n in (1, 2, 5, 7, 8)])
    )
    assert deduplicated_df.columns == documents_df.columns


def test_deduplication_shuffles_text_once(spark, sample_dir, as_on_a_cluster, capsys):
    drop_near_duplicates(datasets.documents(spark, sample_dir)).explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(near_duplicate_groups(make_documents_df(spark, []))) == []
    )
    assert collect_sorted_rows(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        datasets.documents(spark, sample_dir).select("doc_id", "text")
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(ids))
        for ids in reference_connected_components(fingerprints, edges)
        for doc_id in ids
    ]
    assert collect_sorted_rows(near_duplicates(spark, sample_dir)) == sorted(expected)
