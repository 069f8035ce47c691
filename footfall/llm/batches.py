"""Helpers for processing text in Python UDFs as size-bounded batches of complete, valid strings."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A task's working memory scales with this chunk size, or with a single text if that is larger.
BYTES_PER_STEP = 4 << 20

TextBatchFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    text: Column | str,
    func: TextBatchFunction,
    return_type: str,
    size: TextBatchFunction = pc.binary_length,
) -> Column:
    """Apply ``func`` to chunks of sanitized text (see ``sanitize_text``) in an Arrow UDF.

    ``func`` must return one value of ``return_type`` per text. The resulting columns share one
    Python worker, whether they are independent or chained.
    """

    def apply(texts: pa.Array) -> pa.Array:
        texts = _sanitize_text_batch(texts.cast(pa.string()))
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_slices(size(texts))]
        )

    return F.arrow_udf(apply, return_type)(text)


def chunk_slices(sizes: pa.Array) -> Iterator[slice]:
    """Return slices that split items of the given sizes into chunks of about ``BYTES_PER_STEP``."""
    return equal_key_slices(np.cumsum(sizes, dtype=np.int64) // BYTES_PER_STEP)


def equal_key_slices(keys: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal keys."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
        )
    )


def run_start_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal keys."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the offsets into it."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def character_classes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Map each byte of UTF-8 text to the ``class_table`` entry for its code point."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(class_table[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    byte_classes[non_ascii] = class_table[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return byte_classes


def _sanitize_text_batch(texts: pa.Array) -> pa.Array:
    """Worker-side ``sanitize_text``. Running it in the JVM would stop chained UDFs from being fused."""
    texts = texts.fill_null("") if texts.null_count else texts
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            text.decode(errors="replace") for text in texts.view("binary").to_pylist()
        )
    return texts
