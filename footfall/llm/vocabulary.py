"""Byte-level BPE vocabularies, read from the JSON files of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np

from footfall.llm.words import WordSplitter

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A BPE vocabulary: the pre-tokenizer, single-byte token ids and merge rules."""

    splitter: WordSplitter
    # Token id of each byte in word-internal and word-final position.
    inner_ids: np.ndarray
    final_ids: np.ndarray
    # One row (left, right, merged) per merge, lowest rank first.
    merges: np.ndarray
    # In the order of ``splitter.special_strings``.
    special_ids: list[int]
    # Decoded bytes of each token. The end-of-word suffix decodes to a space.
    token_bytes: list[bytes]


@cache
def load_vocabulary(file: str, folder: str | None = None) -> Vocabulary:
    """Load ``file`` from ``folder`` (default: $TOKENIZER_DIR). Executors do not need the file.

    Raises ``ValueError`` for settings whose tokenization this package cannot reproduce.
    """
    path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
    config = json.loads(path.read_text(encoding="utf-8"))
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        raise ValueError(f"{path} is not a plain BPE vocabulary")
    splitter = WordSplitter(config)

    ids = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    inner_ids = [ids[char] for char in _bytes_to_unicode()]
    final_ids = [ids[char + word_suffix] for char in _bytes_to_unicode()]
    token_bytes = {token: bytes([byte]) + b" " for byte, token in enumerate(final_ids)}
    token_bytes |= {token: bytes([byte]) for byte, token in enumerate(inner_ids)}

    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    for left, right, merged in merges:
        if merged in token_bytes or left not in token_bytes or right not in token_bytes:
            raise ValueError(
                f"{path} must make each token once, and only after its two parts"
            )
        token_bytes[merged] = token_bytes[left] + token_bytes[right]

    special_tokens = {
        added["id"]: added["content"].encode() for added in config["added_tokens"]
    }
    token_bytes |= special_tokens
    return Vocabulary(
        splitter,
        np.array(inner_ids, np.int32),
        np.array(final_ids, np.int32),
        np.array(merges, np.int32).reshape(-1, 3),
        list(special_tokens),
        [token_bytes.get(token, b"") for token in range(max(token_bytes) + 1)],
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [c if c.isprintable() and c != " " else next(substitutes) for c in chars]
