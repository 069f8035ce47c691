"""Count byte-pair encoding (BPE) tokens using a heap and a linked list, without emitting ids."""

from __future__ import annotations

from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import datasets
from footfall.llm.batches import map_texts, lengths_to_offsets, sanitize_text
from footfall.llm.vocabulary import WORD_VOCABULARY, Vocabulary, load_vocabulary

CONTEXT_LIMIT = 2048

# Per-task cache limits: the number of words, and the length of each word in bytes.
REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32

# Marks word boundaries and symbols removed by a merge.
_SENTINEL = -1
# Words of at least this many bytes use packed link arrays: slightly slower, but a tenth of the memory.
_LONG_WORD_LENGTH = 1024


class TokenCountCache(dict[bytes, int]):
    """Cache of per-word token counts, computed on first access."""

    def __init__(self, vocabulary: Vocabulary):
        self._inner = vocabulary.inner_ids.tolist()
        self._final = vocabulary.final_ids.tolist()
        self._merges = vocabulary.merges.tolist()
        # Merge ranks by left, then right symbol. _SENTINEL indexes the last entry, which stays empty.
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(len(vocabulary.token_bytes) + 1)
        ]
        for rank, (left, right, _) in enumerate(self._merges):
            self._ranks[left][right] = rank

    def __missing__(self, word: bytes) -> int:
        count = len(word) - self._count_merges(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count

    def _count_merges(self, word: bytes) -> int:
        """Count the BPE merges in ``word``, applying the lowest rank first and the leftmost on ties.

        Heap entries are encoded as ``rank * size + pos``. Stale entries stay on the heap and are
        skipped when popped (lazy deletion), so a word of n bytes takes O(n log n) time.
        """
        ranks = self._ranks
        merges = self._merges
        inner_ids = self._inner
        symbols = [
            _SENTINEL,
            *[inner_ids[byte] for byte in word[:-1]],
            self._final[word[-1]],
            _SENTINEL,
        ]
        size = len(symbols)
        prev_links = (
            list(range(-1, size))
            if size < _LONG_WORD_LENGTH
            else array("i", range(-1, size))
        )
        next_links = prev_links[2:]
        heap = [
            rank * size + pos
            for pos in range(1, size - 2)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        merge_count = 0
        while heap:
            entry = heappop(heap)
            pos = entry % size
            left, right, merged = merges[entry // size]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            merge_count += 1
            symbols[pos], symbols[right_pos] = merged, _SENTINEL
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank * size + prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank * size + pos)
        return merge_count


def count_tokens(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in ``text`` without truncation, matching ``tokenizers`` exactly.

    Null or empty text returns 0. No special tokens are added, but each one in the text counts as 1.
    """
    splitter = vocabulary.splitter
    cache = TokenCountCache(vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        words = splitter.split(texts)
        counts = [cache[word] for word in words.distinct.to_numpy(zero_copy_only=False)]
        counts += [1] * len(splitter.special_strings)
        cumulative_counts = lengths_to_offsets(
            np.array(counts, np.int64)[words.occurrences]
        )
        return pa.array(np.diff(cumulative_counts[words.offsets]))

    return map_texts(text, count_batch, "long")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``CONTEXT_LIMIT``."""
    counts_df = datasets.documents(spark, data_dir).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        count_tokens("text", load_vocabulary(WORD_VOCABULARY)).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)
