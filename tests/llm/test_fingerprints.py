"""Tests for the I-Match lexicon, signatures and signature similarity of edited texts."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from footfall.llm.fingerprints import (
    SUBSET_FRACTIONS,
    build_lexicon,
    signature_similarity,
    with_signatures,
)
from tests.llm.corpus import make_documents_df, prose
from tests.samples import make_df, collect_sorted_rows

TEXTS = [prose(seed) for seed in range(200)]
EDGE_CASE_TEXTS = [
    None,
    "",
    "?!",
    "two words",
    "other words",
    TEXTS[0],
    prose("long", 100_000),
]
IDF_RANGE = {"min_idf": 2.0, "max_idf": 4.5}


def terms(text: str | None) -> set[int]:
    words = {
        word.strip(string.punctuation).lower() for word in (text or "").split()
    } - {""}
    return {xxh3_64_intdigest(word.encode()) for word in words}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(
        make_documents_df(spark, enumerate(TEXTS + EDGE_CASE_TEXTS)), **IDF_RANGE
    )


@pytest.fixture(scope="module")
def plain_lexicon():
    doc_frequencies = Counter(
        term for text in TEXTS + EDGE_CASE_TEXTS for term in terms(text)
    )
    idf = {
        term: math.log(len(TEXTS + EDGE_CASE_TEXTS) / n)
        for term, n in doc_frequencies.items()
    }
    return {
        term
        for term, value in idf.items()
        if IDF_RANGE["min_idf"] <= value <= IDF_RANGE["max_idf"]
    }


def collect_signatures(spark, texts, lexicon):
    signatures_df = with_signatures(make_documents_df(spark, enumerate(texts)), lexicon)
    return [
        signatures
        for _, signatures in collect_sorted_rows(
            signatures_df.select("doc_id", "signatures")
        )
    ]


def compute_similarities(spark, left_texts, right_texts, lexicon):
    pairs = zip(
        collect_signatures(spark, left_texts, lexicon),
        collect_signatures(spark, right_texts, lexicon),
    )
    pairs_df = make_df(spark, pairs, "a array<long>, b array<long>")
    return np.array(
        [
            value
            for (value,) in pairs_df.select(signature_similarity("a", "b")).collect()
        ]
    )


def test_lexicon_contains_exactly_the_terms_in_idf_range(lexicon, plain_lexicon):
    assert len(plain_lexicon) > 500
    assert set(lexicon.hashes.view(np.uint64).tolist()) == plain_lexicon


def test_signature_is_hash_of_sorted_subset_terms(spark, lexicon, plain_lexicon):
    for text, signatures in zip(
        TEXTS[:20], collect_signatures(spark, TEXTS[:20], lexicon)
    ):
        for subset_index, fraction in enumerate(SUBSET_FRACTIONS):
            multiplier = xxh3_64_intdigest(b"", subset_index) | 1
            subset_terms = [
                t
                for t in terms(text) & plain_lexicon
                if t * multiplier % 2**64 < fraction * 2**64
            ]
            sorted_terms = np.sort(np.array(subset_terms, np.uint64).view(np.int64))
            signature = signatures[subset_index] and signatures[subset_index] % 2**64
            assert signature == (
                xxh3_64_intdigest(sorted_terms) if subset_terms else None
            )


def test_signatures_ignore_word_order_case_and_unknown_words(spark, lexicon):
    perturbed_texts = [
        " ".join(["Zq81x", *text.upper().split()[::-1]]) for text in TEXTS
    ]
    assert (compute_similarities(spark, TEXTS, perturbed_texts, lexicon) == 1).all()


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    def compute_mean_similarity(num_replaced):
        edited = (
            a.split()[num_replaced:] + b.split()[:num_replaced]
            for a, b in zip(TEXTS, TEXTS[::-1])
        )
        return compute_similarities(
            spark, TEXTS, list(map(" ".join, edited)), lexicon
        ).mean()

    few_replaced, half_replaced, all_replaced = map(
        compute_mean_similarity, (2, 60, 120)
    )
    assert few_replaced > 0.5 > half_replaced > 0.02 > all_replaced


def test_texts_without_lexicon_terms_match_only_duplicates(spark, lexicon):
    other_texts = ["", "", "?", "two words", "two words"]
    assert compute_similarities(
        spark, EDGE_CASE_TEXTS[:5], other_texts, lexicon
    ).tolist() == [1, 1, 0, 1, 0]


def test_join_fallback_for_large_lexicon_matches_broadcast(
    spark, lexicon, as_on_a_cluster
):
    rows = [*enumerate(TEXTS[:30] + EDGE_CASE_TEXTS), (None, TEXTS[1]), (1, TEXTS[1])]
    documents_df = make_documents_df(spark, rows).withColumn(
        "signatures", F.lit("replaced")
    )
    broadcast_df = with_signatures(documents_df, lexicon)
    joined_df = with_signatures(documents_df, replace(lexicon, max_sent_terms=0))
    assert broadcast_df.columns == joined_df.columns == documents_df.columns
    assert sorted(map(str, broadcast_df.collect())) == sorted(
        map(str, joined_df.collect())
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert collect_sorted_rows(with_signatures(empty_df, build_lexicon(empty_df))) == []
