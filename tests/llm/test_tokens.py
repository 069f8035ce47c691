"""Test token encoding, decoding and counting against ``tokenizers`` and a reference BPE."""

from __future__ import annotations

import json
import os
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm import batches, counting, datasets
from footfall.llm.automaton import compile_automaton, decode, encode, token_round_trips
from footfall.llm.counting import TokenCountCache, count_tokens, token_counts
from footfall.llm.vocabulary import BYTE_VOCABULARY, WORD_VOCABULARY, load_vocabulary
from tests.llm.corpus import (
    reference_token_ids,
    library_tokenizer,
    prose,
    evaluate_column,
)
from tests.samples import make_df, collect_sorted_rows

TOKENIZER_FILES = [BYTE_VOCABULARY, WORD_VOCABULARY]
EDGE_CASE_FRAGMENTS = [
    *"'s 'S 'll 'l ' '' a aa re İ ΑΣ 1 23 ½ ٣ 中文 😀 - ! </w> the ing".split(),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "e\N{COMBINING ACUTE ACCENT}",
    ),
    *" \n\t\x00\x1c\x85\xa0\N{EM SPACE}\N{ZERO WIDTH NO-BREAK SPACE}",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a" * 20_001,
    prose(0, 200_000),
    "".join(EDGE_CASE_FRAGMENTS),
    "same",
    "same",
]


def load_tokenizer_definition(file: str) -> dict:
    return json.loads(
        Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")
    )


def reference_bpe(word: str, merges: list[tuple[str, str]]) -> list[str]:
    symbols = list(word)
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    while candidates := [
        (ranks[p], i) for i, p in enumerate(pairwise(symbols)) if p in ranks
    ]:
        i = min(candidates)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_matches_library_on_arbitrary_text(file, texts):
    automaton = compile_automaton(load_vocabulary(file))
    assert automaton.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        file, texts
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_encode_matches_library_on_batch_with_very_long_words(file):
    rng = Random(0)
    alphabets = ("acgt", "abcdefghijklmnopqrstuvwxyz", "=-*", "中文字")
    texts = [
        prose(0),
        *("".join(rng.choices(letters, k=100_000)) for letters in alphabets),
    ]
    automaton = compile_automaton(load_vocabulary(file))
    assert automaton.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        file, texts
    )


@pytest.mark.parametrize("lockstep_words", [1, 500, 5000])
@pytest.mark.parametrize("seed", range(8))
def test_random_merges_over_two_letters_match_reference_bpe(
    tmp_path, monkeypatch, seed, lockstep_words
):
    monkeypatch.setattr("footfall.llm.automaton.LOCKSTEP_WORDS", lockstep_words)
    rng, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    definition = load_tokenizer_definition(BYTE_VOCABULARY)
    base_tokens = [token for token in definition["model"]["vocab"] if len(token) == 1]
    ids = {token: token_id for token_id, token in enumerate(base_tokens + tokens[2:])}
    definition["model"] |= {"vocab": ids, "merges": merges}
    (tmp_path / "small.json").write_text(json.dumps(definition | {"added_tokens": []}))
    vocabulary = load_vocabulary("small.json", str(tmp_path))
    automaton = compile_automaton(vocabulary)
    cache = TokenCountCache(vocabulary)

    words = [
        "".join(word) for size in range(1, 11) for word in product("ab", repeat=size)
    ]
    expected = [[ids[token] for token in reference_bpe(word, merges)] for word in words]
    assert automaton.encode(pa.array(words)).to_pylist() == expected
    assert [cache[word.encode()] for word in words] == list(map(len, expected))

    # The automaton allows a transition between two tokens iff BPE leaves the pair unchanged.
    pairs = list(
        product([t for t in tokens if reference_bpe(t, merges) == [t]], repeat=2)
    )
    allowed = automaton.arcs.allow(*np.array([[ids[a], ids[b]] for a, b in pairs]).T)
    assert allowed.tolist() == [
        reference_bpe(a + b, merges) == [a, b] for a, b in pairs
    ]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_encodes_and_counts_edge_case_texts_without_truncation(
    spark, monkeypatch, file
):
    monkeypatch.setattr(batches, "BYTES_PER_STEP", 64)
    vocabulary = load_vocabulary(file)
    expected = reference_token_ids(file, EDGE_CASE_TEXTS)
    assert (
        evaluate_column(spark, EDGE_CASE_TEXTS, encode("text", vocabulary)) == expected
    )
    assert evaluate_column(
        spark, EDGE_CASE_TEXTS, count_tokens("text", vocabulary)
    ) == list(map(len, expected))
    assert evaluate_column(spark, [], encode("text", vocabulary)) == []
    assert evaluate_column(spark, [], count_tokens("text", vocabulary)) == []


def test_encode_decode_round_trip(spark):
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    round_trip = decode(encode("text", vocabulary), vocabulary)
    assert evaluate_column(spark, EDGE_CASE_TEXTS, round_trip) == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_invalid_utf8_is_encoded_as_replacement_characters(spark):
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    invalid_utf8 = F.lit(b"a\xff\xe2\x82").cast("string")
    (actual,) = evaluate_column(
        spark, ["b"], encode(F.concat(invalid_utf8, "text"), vocabulary)
    )
    assert [actual] == reference_token_ids(
        BYTE_VOCABULARY, [b"a\xff\xe2\x82b".decode(errors="replace")]
    )


def test_decode_matches_library_on_invalid_token_ids(spark):
    (emoji_ids,) = reference_token_ids(BYTE_VOCABULARY, ["😀"])
    sequences = [
        None,
        [],
        emoji_ids[:1],
        [64, 99_999, *emoji_ids[1:], 50256],
        [None, -1, 64],
    ]
    df = make_df(spark, enumerate(sequences), "number int, ids array<int>")
    decoded = collect_sorted_rows(
        df.select("number", decode("ids", load_vocabulary(BYTE_VOCABULARY)))
    )
    filtered = (
        [token for token in sequence or [] if token and token > 0]
        for sequence in sequences
    )
    tokenizer = library_tokenizer(BYTE_VOCABULARY)
    assert decoded == list(
        enumerate(tokenizer.decode(ids, skip_special_tokens=False) for ids in filtered)
    )


def test_token_count_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(counting, "REMEMBERED_WORDS", 10)
    cache, words = (
        TokenCountCache(load_vocabulary(WORD_VOCABULARY)),
        prose(1).lower().split(),
    )
    words = [word.strip(".") for word in words]
    actual = [cache[word.encode()] for word in words]
    assert actual == list(map(len, reference_token_ids(WORD_VOCABULARY, words)))
    assert len(cache) <= 10


@pytest.mark.parametrize(
    "change", [{"pre_tokenizer": None}, {"model": {"type": "Unigram"}}]
)
def test_rejects_unsupported_tokenizer(tmp_path, change):
    (tmp_path / "other.json").write_text(
        json.dumps(load_tokenizer_definition(BYTE_VOCABULARY) | change)
    )
    with pytest.raises(ValueError, match="not"):
        load_vocabulary("other.json", str(tmp_path))


def test_token_queries_on_realistic_corpus(spark, sample_dir, capsys):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            datasets.documents(spark, sample_dir).select("doc_id", "text")
        )
    )

    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    round_trips_df = token_round_trips(spark, sample_dir)
    assert collect_sorted_rows(round_trips_df) == [
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for doc_id, text, ids in zip(
            doc_ids, texts, reference_token_ids(BYTE_VOCABULARY, texts)
        )
    ]
    assert collect_sorted_rows(token_counts(spark, sample_dir)) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        for doc_id, text, ids in zip(
            doc_ids, texts, reference_token_ids(WORD_VOCABULARY, texts)
        )
    ]
    round_trips_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
