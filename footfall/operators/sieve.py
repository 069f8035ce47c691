"""Find the stored rows that a batch may affect, without shuffling them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.grouping import summarize

# Maximum number of 64-bit words in the bitmap, regardless of key cardinality. With a million keys,
# the false positive rate is about 1 in 70.
BITMAP_WORDS = 1 << 20


class BitmapFilter:
    """A broadcast bitmap of the ``key`` hashes in ``batch``. The batch is re-read on each use.

    All rows with the same key get the same result. Key types must match across DataFrames.
    """

    def __init__(self, batch: DataFrame, *key: Column | str):
        key_hash = F.xxhash64(*key)
        self._word = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
        bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
        self._bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        self._bitmap = summarize(
            batch, [self._word.alias("_word")], _bits=F.bit_or(self._bit)
        )

    def touched(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the batch, plus a few false positives."""
        return self._sift(df, "semi")

    def untouched(self, df: DataFrame) -> DataFrame:
        """Return the exact complement of ``touched``."""
        return self._sift(df, "anti")

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        is_set = (self._word == F.col("_word")) & (
            self._bit.bitwiseAND(F.col("_bits")) != 0
        )
        return df.join(F.broadcast(self._bitmap), is_set, how)
