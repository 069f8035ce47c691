"""Vectorized BPE pre-tokenization: splitting batches of text into words.

Both supported split patterns only split where the character class changes, so they reduce to a
few comparisons of shifted arrays. Each distinct word is then encoded only once.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers, pre_tokenizers

from footfall.llm.batches import (
    run_start_mask,
    character_classes,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
)

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# The normalizer and pre-tokenizer settings of the two supported tokenizer configurations.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BARE_WORD = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_VERBATIM_CONFIG = (None, _BYTE_LEVEL | {"use_regex": True})
_NORMALIZED_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _BARE_WORD},
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
)

# Latin letters and punctuation are already NFC and lowercase the same in every Unicode version.
_LATIN_TEXT = re.compile(r"[\x00-\u02ff\u2002-\u205f]*")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` has ``occurrences[offsets[i]:offsets[i + 1]]``.

    Each occurrence is an index into ``distinct``; special token indices start at ``len(distinct)``.
    """

    distinct: pa.Array
    occurrences: np.ndarray
    offsets: np.ndarray


class WordSplitter:
    """Splits text into words according to a tokenizer ``config``.

    Verbatim mode keeps every byte and attaches a leading space to its word. Normalized mode
    applies NFC, lowercases the text, drops whitespace and splits numbers into single digits.
    """

    def __init__(self, config: dict):
        steps = (config["normalizer"], config["pre_tokenizer"])
        added_tokens = config["added_tokens"]
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if steps not in (_VERBATIM_CONFIG, _NORMALIZED_CONFIG) or any(
            token[flag] for token in added_tokens for flag in unsupported_flags
        ):
            raise ValueError(
                "the tokenizer splits texts in a way that is not supported"
            )
        self.folds = steps == _NORMALIZED_CONFIG
        self.special_strings = [token["content"] for token in added_tokens]
        longest_first = sorted(self.special_strings, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._classes = _unicode_classes()

    def split(self, texts: pa.Array) -> Words:
        """Split ``texts`` into words. The array must not contain nulls."""
        split_texts = [self._special.split(text) for text in texts.to_pylist()]
        passages = [passage for parts in split_texts for passage in parts[::2]]
        if self.folds:
            passages = list(map(_normalize_text, passages))
        words, word_offsets = self._cut(
            *flatten_bytes(pa.array(passages, pa.large_string()))
        )
        encoded = words.dictionary_encode()

        # Within a text, every passage except the first follows a special token.
        special_indices = [
            self.special_strings.index(token)
            for parts in split_texts
            for token in parts[1::2]
        ]
        special_offsets = lengths_to_offsets([len(parts) // 2 for parts in split_texts])
        first_passages = special_offsets + np.arange(len(split_texts) + 1)
        occurrences = np.insert(
            encoded.indices.to_numpy(),
            np.delete(word_offsets, first_passages),
            np.array(special_indices, np.int32) + len(encoded.dictionary),
        )
        return Words(
            encoded.dictionary,
            occurrences,
            word_offsets[first_passages] + special_offsets,
        )

    def _cut(
        self, data: np.ndarray, passage_offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return all words in order, and the number of words before each passage offset."""
        classes = character_classes(data, self._classes)
        boundary_mask = np.zeros(len(data) + 1, bool)
        boundary_mask[passage_offsets] = True
        start_mask = boundary_mask | np.append(run_start_mask(classes), True)
        if self.folds:
            digits = np.flatnonzero(classes == NUMBER)
            start_mask[_character_starts(data, digits)] = True
        else:
            # Split off the last character of a whitespace run; U+0020 attaches to the next word.
            last_spaces = np.flatnonzero(
                (classes == SPACE) & start_mask[1:] & ~boundary_mask[1:]
            )
            start_mask[_character_starts(data, last_spaces)] = True
            start_mask[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
        _split_contractions(data, boundary_mask, start_mask)

        offsets = np.flatnonzero(start_mask)
        words = unflatten_bytes(data, offsets)
        word_starts = offsets[:-1]
        if self.folds:
            non_space = classes[word_starts] != SPACE
            words = words.filter(non_space)
            word_starts = word_starts[non_space]
        return words, np.searchsorted(word_starts, passage_offsets)


def _normalize_text(passage: str) -> str:
    if _LATIN_TEXT.fullmatch(passage):
        return passage.lower()
    return normalizers.Lowercase().normalize_str(
        normalizers.NFC().normalize_str(passage)
    )


def _character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the start offset of the UTF-8 character containing each byte in ``positions``."""
    while (is_continuation := data[positions] >> 6 == 0b10).any():
        positions = positions - is_continuation
    return positions


def _split_contractions(
    data: np.ndarray, boundary_mask: np.ndarray, start_mask: np.ndarray
) -> None:
    """Update ``start_mask`` in place to split off contractions whose apostrophe starts a word."""
    apostrophes = np.flatnonzero(data == ord("'"))
    for contraction in map(str.encode, CONTRACTIONS):
        positions = apostrophes[start_mask[apostrophes]]
        for offset in range(1, len(contraction)):
            positions = positions[~boundary_mask[positions + offset]]
            positions = positions[data[positions + offset] == contraction[offset]]
        start_mask[positions + 1] = False
        start_mask[positions + len(contraction)] = True


def _unicode_classes() -> np.ndarray:
    """Classify every code point using the Unicode version that ``tokenizers`` was built with."""
    # Letters, numbers and whitespace all lie in the first four planes.
    all_chars = np.arange(4 << 16, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in matcher.pre_tokenize_str(all_chars):
            classes[start:end] = char_class
    return classes
