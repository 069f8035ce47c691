"""BPE encoding and decoding using a tokenization automaton.

Transitions are labelled with tokens, and the automaton accepts exactly the token sequences that
BPE produces. Each word therefore has a unique path, which is its encoding, so no pairs are ranked
or merged at runtime. See Berglund, Martens and van der Merwe, "Constructing a BPE tokenization
DFA", 2024, and Cognetta and Okazaki, "Tokenization as finite-state transduction", 2024.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import datasets
from footfall.llm.batches import (
    unflatten_bytes,
    equal_key_slices,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
)
from footfall.llm.vocabulary import BYTE_VOCABULARY, Vocabulary, load_vocabulary

NO_TOKEN = -1
IDS_PER_CHUNK = 1 << 20
# Below this many words, scalar traversal is faster than vectorized traversal.
LOCKSTEP_WORDS = 16


class TransitionTable:
    """DFA transition table, built by applying each merge in turn to a single-state automaton.

    Merging (left, right) adds a ``merged`` transition alongside every ``left right`` path and
    redirects ``left`` transitions to a copy of their target state with no ``right`` transition.
    All transitions for a token thus share one target state, and a state is identified by its
    missing transitions. Token columns are ordered so that each merge removes one contiguous range
    of columns; only these ranges (gaps) are stored.
    """

    def __init__(self, vocabulary: Vocabulary):
        merges = vocabulary.merges.tolist()
        alphabet = np.union1d(vocabulary.inner_ids, vocabulary.final_ids).tolist()
        width = len(vocabulary.token_bytes) + 1
        columns, spans = _assign_columns(alphabet, merges, width)

        gaps = [array("i")]
        targets = dict.fromkeys(alphabet, 0)
        for (left, right, merged), span in zip(merges, spans):
            if left not in targets or right not in targets:
                continue
            state_gaps = gaps[targets[left]]
            if bisect_right(state_gaps, columns[right]) % 2 == 0:
                targets[merged] = targets[right]
                targets[left] = len(gaps)
                gaps.append(_add_gap(state_gaps, columns[right], columns[right] + span))

        self.tokens = np.array(list(targets))
        self._columns = np.array(columns)
        # NO_TOKEN indexes the last entry, which always maps to the start state.
        self._rows = np.zeros(width, np.int64)
        self._rows[self.tokens] = np.array(list(targets.values())) * width
        states = sorted(set(targets.values()))
        self._gaps = np.concatenate(
            [np.array(gaps[s], np.int64) + s * width for s in states]
        )

    def allow(self, previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Check whether each token is a valid transition from the previous token's target state."""
        cells = self._rows[previous] + self._columns[tokens]
        return np.searchsorted(self._gaps, cells, "right") & 1 == 0

    def one_by_one(self) -> Callable[[int, int], bool]:
        """Return a scalar version of ``allow`` that avoids the overhead of array operations."""
        rows = self._rows.data
        columns = self._columns.data
        gaps = self._gaps.data
        return (
            lambda previous, token: bisect_right(gaps, rows[previous] + columns[token])
            & 1
            == 0
        )


class LabelTrie:
    """Array-backed trie that matches transition labels against sequences of single-byte tokens."""

    def __init__(self, vocabulary: Vocabulary, tokens: np.ndarray):
        token_symbols = {token: (token,) for token in tokens.tolist()}
        for left, right, merged in vocabulary.merges.tolist():
            if merged in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
        children: dict[tuple[int, int], int] = {}
        terminal_nodes = []
        for sequence in token_symbols.values():
            node = 0
            for symbol in sequence:
                node = children.setdefault((node, symbol), len(children) + 1)
            terminal_nodes.append(node)

        parents, symbols = np.array(list(children)).T
        self.stop = symbols.max() + 1
        self._parents = np.append(-1, parents)
        self._rows, self._children = _pack_rows(parents, symbols, self.stop)
        self._longest = np.full(len(self._parents), NO_TOKEN)
        self._longest[terminal_nodes] = tokens
        while len(unlabelled := np.flatnonzero(self._longest[1:] == NO_TOKEN)):
            self._longest[unlabelled + 1] = self._longest[parents[unlabelled]]

        self.lengths = np.zeros(len(vocabulary.token_bytes), np.int64)
        self.lengths[tokens] = list(map(len, token_symbols.values()))
        self.next_shorter = np.full_like(self.lengths, NO_TOKEN)
        self.next_shorter[tokens] = self._longest[self._parents[terminal_nodes]]

    def longest_at(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position. The last symbol must be ``stop``."""
        deepest_nodes = np.zeros(len(symbols), np.int64)
        pos = np.arange(len(symbols))
        nodes = np.zeros_like(deepest_nodes)
        depth = 0
        while len(pos):
            next_nodes = self._children[
                self._rows[nodes] + symbols[depth:][pos]
            ].astype(np.int64)
            active = np.flatnonzero(self._parents[next_nodes] == nodes)
            pos = pos[active]
            nodes = next_nodes[active]
            depth = depth + 1
            deepest_nodes[pos] = nodes
        return self._longest[deepest_nodes]


class BpeAutomaton:
    """BPE tokenizer that holds a vocabulary's lookup tables and vectorizes traversal over words."""

    def __init__(self, vocabulary: Vocabulary):
        self.arcs = TransitionTable(vocabulary)
        self._labels = LabelTrie(vocabulary, self.arcs.tokens)
        self._splitter = vocabulary.splitter
        self._inner_ids = vocabulary.inner_ids
        self._final_ids = vocabulary.final_ids
        self._specials = pa.array(
            [[i] for i in vocabulary.special_ids], pa.list_(pa.int32())
        )
        # The extra empty entry is used to decode unknown token IDs.
        self._spellings = pa.array([*vocabulary.token_bytes, b""], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        words = self._splitter.split(texts)
        encodings = pa.concat_arrays([self._paths(words.distinct), self._specials])
        ids = encodings.take(words.occurrences)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def decode(self, sequences: pa.ListArray) -> pa.BinaryArray:
        """Decode each sequence of token IDs to bytes."""
        unknown_id = len(self._spellings) - 1
        ids = sequences.flatten().fill_null(unknown_id).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, offsets = flatten_bytes(self._spellings.take(lookup_ids))
        lengths = sequences.value_lengths().fill_null(0).to_numpy()
        return unflatten_bytes(data, offsets[lengths_to_offsets(lengths)]).cast(
            pa.binary()
        )

    def _paths(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        ends = offsets[1:]
        symbols = self._inner_ids[data]
        symbols[ends - 1] = self._final_ids[data[ends - 1]]
        backpointers = self._walk(np.insert(symbols, ends, self._labels.stop))
        pos = np.flatnonzero(backpointers != NO_TOKEN)
        starts = np.searchsorted(pos, offsets + np.arange(len(offsets)))
        return pa.ListArray.from_arrays(
            starts.astype(np.int32), backpointers[pos].astype(np.int32)
        )

    def _walk(self, symbols: np.ndarray) -> np.ndarray:
        """Traverse ``stop``-terminated words and return the token ending at each position.

        Each word takes the longest valid transition and backtracks at dead ends. Only one path
        leads to any position, so none is entered twice and the cost is linear in word length.
        The last few words, which are the longest, fall back to scalar traversal.
        """
        trie = self._labels
        longest = trie.longest_at(symbols)
        backpointers = np.full(len(symbols), NO_TOKEN)
        pos = np.flatnonzero(np.roll(symbols == trie.stop, 1))
        tokens = longest[pos]
        while len(pos) >= LOCKSTEP_WORDS:
            allowed = self.arcs.allow(backpointers[pos], tokens)
            pos += allowed * trie.lengths[tokens]
            backpointers[pos[allowed]] = tokens[allowed]
            tokens = np.where(allowed, longest[pos], trie.next_shorter[tokens])
            active = np.flatnonzero(symbols[pos] != trie.stop)
            pos, tokens = pos[active], tokens[active]
            while len(dead_ends := np.flatnonzero(tokens == NO_TOKEN)):
                last_tokens = backpointers[pos[dead_ends]]
                backpointers[pos[dead_ends]] = NO_TOKEN
                pos[dead_ends] -= trie.lengths[last_tokens]
                tokens[dead_ends] = trie.next_shorter[last_tokens]
        for start, token in zip(pos.tolist(), tokens.tolist()):
            self._finish_word(
                start, token, symbols.data, longest.data, backpointers.data
            )
        return backpointers

    def _finish_word(
        self,
        pos: int,
        token: int,
        symbols: memoryview,
        longest: memoryview,
        backpointers: memoryview,
    ) -> None:
        """Finish one word with scalar traversal, resuming from candidate ``token`` at ``pos``."""
        is_allowed = self.arcs.one_by_one()
        stop = int(self._labels.stop)
        lengths = self._labels.lengths.data
        next_shorter = self._labels.next_shorter.data
        while symbols[pos] != stop:
            if token == NO_TOKEN:
                last_token, backpointers[pos] = backpointers[pos], NO_TOKEN
                pos = pos - lengths[last_token]
                token = next_shorter[last_token]
            elif is_allowed(backpointers[pos], token):
                pos += lengths[token]
                backpointers[pos], token = token, longest[pos]
            else:
                token = next_shorter[token]


@cache
def compile_automaton(vocabulary: Vocabulary) -> BpeAutomaton:
    """Build and cache the automaton for a vocabulary. Its size depends only on the merges."""
    return BpeAutomaton(vocabulary)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token IDs without truncation, matching the ``tokenizers`` library exactly.

    Null or empty text yields no tokens. Special tokens are never added automatically, but are
    recognized when they appear in the text.
    """
    return map_texts(text, compile_automaton(vocabulary).encode, "array<int>")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to text, including special tokens.

    Null and unknown IDs are skipped, and a null array decodes to an empty string. Invalid UTF-8,
    such as a sequence truncated mid-character, is replaced with U+FFFD.
    """
    automaton = compile_automaton(vocabulary)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for chunk_slice in equal_key_slices(np.cumsum(lengths) // IDS_PER_CHUNK):
                yield automaton.decode(batch[chunk_slice])

    return F.make_valid_utf8(F.arrow_udf(decode_batches, "binary")(ids).cast("string"))


def _assign_columns(
    alphabet: list[int], merges: list[list[int]], width: int
) -> tuple[list[int], list[int]]:
    """Return each token's column index and the number of columns that each merge removes.

    A state with no ``right`` transition never gains transitions for tokens that later merges build
    with ``right`` as their prefix. Columns are therefore assigned in preorder: each token is
    followed by the subtrees of the tokens that extend it, latest merge first.
    """
    subtree_sizes = [1] * width
    offsets, spans = [], []
    for left, right, merged in reversed(merges):
        offsets.append(subtree_sizes[left])
        subtree_sizes[left] += subtree_sizes[merged]
        spans.append(subtree_sizes[right])
    columns, next_column = [0] * width, 0
    for token in alphabet:
        columns[token], next_column = next_column, next_column + subtree_sizes[token]
    for (left, _, merged), offset in zip(merges, reversed(offsets)):
        columns[merged] = columns[left] + offset
    return columns, spans[::-1]


def _add_gap(gaps: array, start: int, end: int) -> array:
    """Merge a range into sorted, disjoint ranges stored as alternating starts and ends."""
    lo = bisect_left(gaps, start)
    hi = bisect_right(gaps, end)
    bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return gaps[:lo] + array("i", bounds) + gaps[hi:]


def _pack_rows(
    parents: np.ndarray, symbols: np.ndarray, stop: int
) -> tuple[np.ndarray, ...]:
    """Build lookup tables for ``children[rows[node] + symbol]``, trimming each row's empty ends.

    Looking up a missing child returns a node with a different parent.
    """
    lowest = np.full(len(parents) + 1, stop)
    highest = np.zeros(len(parents) + 1, np.int64)
    np.minimum.at(lowest, parents, symbols)
    np.maximum.at(highest, parents, symbols)
    starts = lengths_to_offsets(np.maximum(highest - lowest + 1, 0)) + stop
    rows = starts[:-1] - lowest
    children = np.zeros(starts[-1] + stop + 1, np.int32)
    children[rows[parents] + symbols] = np.arange(len(parents)) + 1
    return rows, children


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests for comparing runs or tokenizers.

    Both operations run in a single UDF, so token IDs are never copied out of the Python worker.
    """
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    automaton = compile_automaton(vocabulary)
    id_strings = pa.array(map(str, range(len(vocabulary.token_bytes))))

    def hash_values(values: pa.Array) -> pa.Array:
        return pa.array(
            [sha256(value.as_buffer()).hexdigest() for value in values], pa.string()
        )

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = automaton.encode(texts)
        formatted_ids = pa.ListArray.from_arrays(
            ids.offsets, id_strings.take(ids.values)
        )
        ids_csv = pc.binary_join(formatted_ids, ",")
        decoded = automaton.decode(ids)
        fields = (
            ids.value_lengths().cast("int64"),
            hash_values(ids_csv),
            hash_values(decoded),
        )
        return pa.StructArray.from_arrays(
            fields, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    stats = map_texts(
        "text", round_trip, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    documents_df = datasets.documents(spark, data_dir)
    return documents_df.select("doc_id", stats.alias("trip")).select("doc_id", "trip.*")
