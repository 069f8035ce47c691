"""Harmonic bin packing of tokenized documents into training sequences.

A piece whose length lies in (capacity / (k + 1), capacity / k] belongs to class k, and a sequence
of class k is closed once it holds k pieces (Lee and Lee, "A simple on-line bin-packing algorithm",
1985). Each partition is packed independently, so no shuffle is needed, and a task holds at most
one open sequence per class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import datasets
from footfall.llm.automaton import compile_automaton
from footfall.llm.batches import chunk_slices, sanitize_text
from footfall.llm.vocabulary import WORD_VOCABULARY, Vocabulary, load_vocabulary

ID_TYPE = np.dtype("<u4")

_PIECE_FIELDS = ("doc_id", "doc_tokens", "start", "length", "offset")
_PIECES_ARROW_TYPE = pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64())))


@dataclass
class Piece:
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut_off(self, length: int) -> Piece:
        """Remove the first ``length`` tokens from this piece and return them as a new piece."""
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length].copy())
        self.start, self.ids = self.start + len(head.ids), self.ids[length:]
        return head


class HarmonicBins:
    """A task's open sequences, keyed by size class (the number of pieces in a closed sequence)."""

    def __init__(self, capacity: int, max_padding: float):
        self._capacity = capacity
        self._allowed_padding = capacity * max_padding
        self._open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Add a document to the bins and yield any completed sequences."""
        while len(document.ids):
            piece = document.cut_off(self._next_length(len(document.ids)))
            size_class = self._capacity // len(piece.ids)
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                yield self._open.pop(size_class)

    def flush(self) -> Iterator[list[Piece]]:
        """Concatenate the remaining pieces into sequences. Only the last may be partly filled."""
        sequence, remaining_capacity = [], self._capacity
        for size_class in sorted(self._open):
            for piece in self._open.pop(size_class):
                while len(piece.ids):
                    sequence.append(piece.cut_off(remaining_capacity))
                    remaining_capacity -= len(sequence[-1].ids)
                    if not remaining_capacity:
                        yield sequence
                        sequence, remaining_capacity = [], self._capacity
        if sequence:
            yield sequence

    def _next_length(self, length: int) -> int:
        """Cap ``length`` at capacity, then lower it by size class until padding is within limit."""
        length = min(length, self._capacity)
        while self._capacity % length > self._allowed_padding:
            length = self._capacity // (self._capacity // length + 1)
        return length


def pack(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 1 / 32,
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``), append ``end_id`` to each, and pack them.

    Returns one row per sequence: ``sequence_id``, unique but not consecutive; ``ids``, at most
    ``capacity`` little-endian 32-bit token ids without padding; and ``pieces``, which lists each
    piece's ``doc_id``, ``doc_tokens``, ``start`` in the document, ``length`` and ``offset``.

    ``max_padding`` is the maximum fraction of unused capacity in any sequence except a task's last.
    Documents are split to meet this limit, so lower values produce more, shorter pieces. Every
    token belongs to exactly one piece.

    Null or empty text produces only ``end_id``, and long text spans multiple sequences. All rows
    are packed, including those with a null or duplicate ``doc_id``. Empty input produces no
    sequences, and other columns are ignored.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "capacity must be positive, and max_padding lie between 0 and 1"
        )
    automaton = compile_automaton(vocabulary)

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Piece]:
        for doc_id, encoded in zip(
            batch["doc_id"].to_pylist(), automaton.encode(batch["text"])
        ):
            token_ids = np.append(encoded.values.to_numpy(), end_id).astype(ID_TYPE)
            yield Piece(doc_id, len(token_ids), 0, token_ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = HarmonicBins(capacity, max_padding)
        for batch in batches:
            for chunk in chunk_slices(pc.binary_length(batch["text"])):
                yield _to_record_batch(
                    sequence
                    for document in tokenize_batch(batch[chunk])
                    for sequence in bins.add(document)
                )
        yield _to_record_batch(bins.flush())

    texts_df = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    # Sort deterministically so that a retried task produces identical sequences.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    piece_schema = ", ".join(f"{name}: long" for name in _PIECE_FIELDS)
    sequences_df = sorted_df.mapInArrow(
        pack_partition, f"ids binary, pieces array<struct<{piece_schema}>>"
    )
    return sequences_df.select(
        F.monotonically_increasing_id().alias("sequence_id"), "ids", "pieces"
    )


def describe_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece of the packed ``sequences``, replacing token ids with a checksum."""
    bytes_per_id = ID_TYPE.itemsize
    return sequences.select("sequence_id", "ids", F.inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32(substring(ids, int({bytes_per_id} * offset + 1), int({bytes_per_id} * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def training_pieces(documents: DataFrame) -> DataFrame:
    """Return piece metadata for sequences of 4096 word-level tokens, ending documents with id 2."""
    return describe_pieces(pack(documents, load_vocabulary(WORD_VOCABULARY), end_id=2))


def _to_record_batch(sequences: Iterable[list[Piece]]) -> pa.RecordBatch:
    ids, piece_metadata = [], []
    for pieces in sequences:
        ids.append(b"".join(piece.ids for piece in pieces))
        piece_metadata.append([])
        offset = 0
        for piece in pieces:
            length = len(piece.ids)
            piece_metadata[-1].append(
                (piece.doc_id, piece.doc_tokens, piece.start, length, offset)
            )
            offset += length
    columns = {
        "ids": pa.array(ids, pa.binary()),
        "pieces": pa.array(piece_metadata, _PIECES_ARROW_TYPE),
    }
    return pa.record_batch(columns)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and return the location of each piece."""
    return training_pieces(datasets.documents(spark, data_dir))
