"""Score document quality with a conditional random field (CRF) that labels lines as good or bad.

A line's label depends on its own features and on the features and labels of adjacent lines. The
length-weighted mean of the line marginals gives the expected fraction of a document that is in
good lines, and a logistic model maps that fraction to the probability that the document is good.
No feature is specific to a word or language.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import crf, datasets
from footfall.llm.batches import (
    run_start_mask,
    character_classes,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    chunk_slices,
    sanitize_text,
)
from footfall.llm.sampling import bounded_sample, limit_to_budget
from footfall.operators.grouping import summarize
from footfall.scratch import materialize

QUALITY_THRESHOLD = 0.5

# Characters are counted by class: these ASCII groups first, then the rest by Unicode category.
_ASCII_GROUPS = (
    whitespace,
    ".,",
    ":;",
    "!?",
    "\"'",
    "()[]{}<>",
    "|/\\",
    "-_",
    "#$%&*+=@^~`",
)
_CATEGORIES = ("Lu", "Ll", "L", "M", "N", "P", "S", "")
_NUM_CHARACTER_CLASSES = len(_ASCII_GROUPS) + len(_CATEGORIES)

# Cap length features at this many bytes so that line wrapping doesn't determine the score.
_LONG_LENGTH_THRESHOLD = 60
_REPEAT_WINDOW_WORDS = 8

# Estimated feature memory per line, excluding its text.
_BYTES_PER_LINE = 512


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF (``lines``) and a document-level classifier (``verdict``).

    The classifier scores a document's good-line fraction as a chain of length one.
    """

    lines: crf.ChainModel
    verdict: crf.ChainModel


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    max_bytes: int = 64 << 20,
) -> QualityModel:
    """Train on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``).

    The model is fitted to a sample of whole labelled documents, limited to ``max_documents`` and
    ``max_bytes``. Null ids, null labels and labels with no matching document are ignored. Multiple
    labels are resolved by majority vote, with ties counted as good. With no labels, every score is
    0.5.
    """
    valid_labels_df = labels.filter("quality IS NOT NULL")
    majority_labels_df = summarize(
        valid_labels_df, ["doc_id"], good="avg(int(quality)) >= 0.5"
    )
    matched_labels_df = materialize(
        majority_labels_df.join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels_df = F.broadcast(
        bounded_sample(matched_labels_df, max_documents, "doc_id")
    )
    labeled_df = documents.select("doc_id", sanitize_text("text").alias("text")).join(
        sampled_labels_df, "doc_id"
    )
    deduplicated_df = (
        labeled_df.distinct().orderBy("doc_id", "text").limit(max_documents)
    )
    line_count = F.regexp_count("text", F.lit("\n")).cast("long") + 1
    estimated_bytes = F.octet_length("text") + _BYTES_PER_LINE * line_count
    sample = limit_to_budget(
        deduplicated_df, estimated_bytes, max_bytes, "doc_id"
    ).toArrow()

    chains, line_lengths = featurize_lines(
        sample["text"].combine_chunks(), _build_character_classes()
    )
    doc_labels = sample["good"].to_numpy().astype(bool)
    line_model = _fit_line_model(chains, line_lengths, doc_labels)
    return QualityModel(
        line_model,
        crf.fit(
            _aggregate_line_scores(line_model, chains, line_lengths),
            doc_labels,
            penalty=0.01,
        ),
    )


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability that a text is good, based on the fraction of it in good lines.

    All lines are scored, without truncation. Null or empty text has a good fraction of zero and
    scores the same as entirely bad text.
    """
    char_classes = _build_character_classes()

    def score_batch(texts: pa.Array) -> pa.Array:
        good_fractions = _aggregate_line_scores(
            model.lines, *featurize_lines(texts, char_classes)
        )
        return pa.array(model.verdict.marginals(good_fractions))

    return map_texts(text, score_batch, "double", _estimate_memory_size)


def line_scores(text: Column | str, model: QualityModel) -> Column:
    """Return each line's probability of being good, in the order of ``split(text, '\\n')``."""
    char_classes = _build_character_classes()

    def score_batch(texts: pa.Array) -> pa.Array:
        chains, _ = featurize_lines(texts, char_classes)
        marginals = model.lines.marginals(chains)
        return pa.ListArray.from_arrays(chains.offsets.astype(np.int32), marginals)

    return map_texts(text, score_batch, "array<double>", _estimate_memory_size)


def featurize_lines(
    texts: pa.Array, char_classes: np.ndarray
) -> tuple[crf.Chains, np.ndarray]:
    """Return one chain of lines per text, and the length of each line in characters.

    Features are computed in bounded chunks of lines, even within a single text.
    """
    documents = pc.split_pattern(texts, "\n")
    lines = documents.flatten()
    occurrence_counts = _count_occurrences_per_list(documents)

    def iter_feature_chunks() -> Iterator[np.ndarray]:
        for chunk in list(chunk_slices(_estimate_memory_size(lines))) or [slice(0)]:
            yield _line_features(lines[chunk], occurrence_counts[chunk], char_classes)

    line_lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    return (
        crf.Chains(iter_feature_chunks, documents.value_lengths().to_numpy()),
        line_lengths,
    )


def _fit_line_model(
    chains: crf.Chains, line_lengths: np.ndarray, doc_labels: np.ndarray
) -> crf.ChainModel:
    """Fit the line-level model using document labels as weak supervision.

    All lines of a good document are labelled good. Bad documents often contain good lines too, such
    as a licence, which an initial fit on individual lines identifies. The final model trains on
    each line both in its chain and in isolation, so that context supplements the line's own
    features rather than replacing them.
    """
    line_counts = np.diff(chains.offsets)
    ones = np.ones(len(line_lengths), np.int64)
    inherited_labels = np.repeat(doc_labels, line_counts)
    single_line_chains = crf.Chains(chains.features, ones)
    initial_scores = crf.fit(single_line_chains, inherited_labels, steps=30).marginals(
        single_line_chains
    )
    line_labels = inherited_labels | _select_good_minority(
        initial_scores, line_lengths, line_counts
    )
    combined_chains = crf.Chains(
        np.tile(chains.features, (2, 1)), np.append(line_counts, ones)
    )
    return crf.fit(combined_chains, np.tile(line_labels, 2), steps=60)


def _estimate_memory_size(texts: pa.Array) -> pa.Array:
    """Estimate each text's memory usage as its byte length plus a fixed overhead per line."""
    line_counts = pc.add(pc.count_substring(texts, "\n").cast(pa.int64()), 1)
    return pc.add(pc.binary_length(texts), pc.multiply(line_counts, 64))


def _aggregate_line_scores(
    model: crf.ChainModel, chains: crf.Chains, line_lengths: np.ndarray
) -> crf.Chains:
    """Reduce each document to a one-item chain holding its length-weighted mean line marginal."""
    starts = chains.offsets[:-1]
    expected_good_chars = np.add.reduceat(
        model.marginals(chains) * line_lengths, starts
    )
    good_fractions = expected_good_chars / np.add.reduceat(line_lengths, starts).clip(1)
    ones = np.ones(len(starts), np.int64)
    return crf.Chains(np.column_stack([ones, good_fractions]), ones)


def _line_features(
    lines: pa.Array, occurrence_counts: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    data, offsets = flatten_bytes(lines)
    byte_lengths = np.diff(offsets)
    bin_indices = np.repeat(
        np.arange(len(lines)) * _NUM_CHARACTER_CLASSES, byte_lengths
    )
    bin_indices += character_classes(data, char_classes)
    class_counts = np.bincount(
        bin_indices, minlength=len(lines) * _NUM_CHARACTER_CLASSES
    ).reshape(-1, _NUM_CHARACTER_CLASSES)

    words = pc.ascii_split_whitespace(lines)
    word_counts = np.maximum(words.value_lengths().to_numpy(), 1)
    line_indices, word_keys = _encode_keys_per_list(words)
    consecutive_repeats = np.bincount(
        line_indices[~run_start_mask(word_keys)], minlength=len(lines)
    )
    recent_repeats = np.bincount(
        line_indices[_is_recent_repeat(word_keys)], minlength=len(lines)
    )
    columns = [
        np.ones(len(lines)),
        np.log1p(np.minimum(byte_lengths, _LONG_LENGTH_THRESHOLD)) / 4,
        np.log1p(np.minimum(byte_lengths / word_counts, _LONG_LENGTH_THRESHOLD)) / 2,
        4 * np.sqrt(class_counts / np.maximum(byte_lengths, 1)[:, None]),
        4 * consecutive_repeats / word_counts,
        4 * recent_repeats / word_counts,
        (1 - 1 / occurrence_counts) * (byte_lengths > 0),
    ]
    return np.column_stack(columns)


def _is_recent_repeat(keys: np.ndarray) -> np.ndarray:
    """Return a mask of keys that match any of the previous ``_REPEAT_WINDOW_WORDS`` keys."""
    is_repeat = np.zeros(len(keys), bool)
    for lag in range(1, _REPEAT_WINDOW_WORDS + 1):
        is_repeat[lag:] |= keys[lag:] == keys[:-lag]
    return is_repeat


def _count_occurrences_per_list(lists: pa.ListArray) -> np.ndarray:
    """Count how often each string occurs in its own list."""
    _, keys = _encode_keys_per_list(lists)
    unique_keys, counts = np.unique(keys, return_counts=True)
    return counts[np.searchsorted(unique_keys, keys)]


def _encode_keys_per_list(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's list index and a composite (list, value) key that sorts by list."""
    list_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    encoded = lists.flatten().dictionary_encode()
    return (
        list_indices,
        list_indices * len(encoded.dictionary) + encoded.indices.to_numpy(),
    )


def _select_good_minority(
    scores: np.ndarray, line_lengths: np.ndarray, line_counts: np.ndarray
) -> np.ndarray:
    """Select lines above the threshold, best first, while they total under half their document."""
    doc_indices = np.repeat(np.arange(len(line_counts)), line_counts)
    order = np.lexsort((-scores, doc_indices))
    cumulative_lengths = lengths_to_offsets(line_lengths[order])
    doc_offsets = lengths_to_offsets(line_counts)
    midpoints = (
        cumulative_lengths[doc_offsets[:-1]] + cumulative_lengths[doc_offsets[1:]]
    ) / 2
    in_minority = np.empty(len(line_lengths), bool)
    in_minority[order] = cumulative_lengths[1:] < midpoints[doc_indices]
    return in_minority & (scores > QUALITY_THRESHOLD)


@cache
def _build_character_classes() -> np.ndarray:
    @cache
    def get_class_id(category: str) -> int:
        return len(_ASCII_GROUPS) + list(map(category.startswith, _CATEGORIES)).index(
            True
        )

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    char_classes = np.fromiter(map(get_class_id, categories), np.uint8)
    for class_id, group in enumerate(_ASCII_GROUPS):
        char_classes[list(group.encode())] = class_id
    return char_classes


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set used for evaluation."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % 3).eqNullSafe(1)


def corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the documents in ``data_dir``, excluding held-out labels."""
    train_labels_df = datasets.labels(spark, data_dir).filter(
        ~is_held_out(F.col("doc_id"))
    )
    return train_quality_model(datasets.documents(spark, data_dir), train_labels_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored_df = datasets.documents(spark, data_dir).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        quality_score("text", corpus_quality_model(spark, data_dir)).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )
