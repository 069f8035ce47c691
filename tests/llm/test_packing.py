"""Tests for harmonic bin packing: each token packed once, low padding, one size class per sequence."""

from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from footfall.llm import datasets
from footfall.llm.packing import HarmonicBins, Piece, pack, packed_pieces
from footfall.llm.vocabulary import WORD_VOCABULARY, load_vocabulary
from tests.llm.corpus import make_documents_df, reference_token_ids, prose
from tests.samples import collect_sorted_rows

END_TOKEN_ID = 2


@pytest.mark.parametrize("max_padding", [0, 1 / 32, 1])
def test_closed_sequence_piece_count_matches_size_class(max_padding):
    bins = HarmonicBins(100, max_padding)
    lengths = np.random.default_rng(0).integers(1, 250, 2000)
    closed_sequences = [
        sequence for n in lengths for sequence in bins.add(Piece(0, n, 0, np.zeros(n)))
    ]
    for sequence in closed_sequences:
        assert {100 // len(piece.ids) for piece in sequence} == {len(sequence)}
    closed_sizes = [
        sum(len(piece.ids) for piece in sequence) for sequence in closed_sequences
    ]
    flushed_sizes = [
        sum(len(piece.ids) for piece in sequence) for sequence in bins.flush()
    ]
    assert 100 * (1 - max_padding) <= min(closed_sizes) and max(closed_sizes) <= 100
    assert (
        set(flushed_sizes[:-1]) <= {100}
        and sum(closed_sizes + flushed_sizes) == lengths.sum()
    )


@pytest.mark.parametrize("capacity", [1, 64])
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, capacity):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(3, 2000)),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    rows += [(doc_id, prose(doc_id, doc_id)) for doc_id in range(5, 60)]
    packed_df = pack(
        make_documents_df(spark, rows),
        load_vocabulary(WORD_VOCABULARY),
        END_TOKEN_ID,
        capacity,
    )
    sequences = packed_df.collect()
    packed_tokens = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            indexed_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            packed_tokens.update(
                (piece.doc_id, piece.doc_tokens, *entry) for entry in indexed_tokens
            )
            offset += piece.length
        assert 0 < offset == len(ids) <= capacity

    encoded = zip(
        rows, reference_token_ids(WORD_VOCABULARY, (text for _, text in rows))
    )
    assert packed_tokens == Counter(
        (row[0], len(ids) + 1, *entry)
        for row, ids in encoded
        for entry in enumerate([*ids, END_TOKEN_ID])
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n % 30, prose(n, n)) for n in range(50)]
    vocabulary = load_vocabulary(WORD_VOCABULARY)
    forward_result, reversed_result = (
        pack(
            make_documents_df(spark, input_rows).coalesce(1),
            vocabulary,
            END_TOKEN_ID,
            64,
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack(
            make_documents_df(spark, []), load_vocabulary(WORD_VOCABULARY), END_TOKEN_ID
        ).collect()
        == []
    )


def test_sample_corpus_is_fully_packed_with_low_padding(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            datasets.documents(spark, sample_dir).select("doc_id", "text")
        )
    )
    encoded = dict(zip(texts, reference_token_ids(WORD_VOCABULARY, texts.values())))
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    pieces = collect_sorted_rows(packed_pieces(spark, sample_dir))
    for doc_id, start, length, checksum, doc_tokens, sequence_id, _ in pieces:
        ids = np.array([*encoded[doc_id], END_TOKEN_ID], "<u4")
        assert (start, doc_tokens) == (tokens_per_doc[doc_id], len(ids))
        assert checksum == crc32(ids[start : start + length])
        tokens_per_doc[doc_id] += length
        tokens_per_sequence[sequence_id] += length
    assert tokens_per_doc == {doc_id: len(ids) + 1 for doc_id, ids in encoded.items()}
    assert max(tokens_per_sequence.values()) <= 4096 and sum(
        tokens_per_sequence.values()
    ) > 0.98 * 4096 * len(tokens_per_sequence)
