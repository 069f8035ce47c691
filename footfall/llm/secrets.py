"""Secret detection and redaction using only built-in Spark functions.

Three regexes match secrets with known formats. In addition, every long run of key-like characters
is scored by two character-level first-order Markov models, one for random strings and one for
ordinary identifiers. A run is flagged if the log-likelihood ratio strongly favours the former.

A span is (``kind``, ``start``, ``end``), with zero-based code point offsets and an exclusive end.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import datasets
from footfall.llm.arrays import let, cumulative_max, cumulative_sum
from footfall.llm.batches import sanitize_text
from footfall.llm.sampling import bounded_sample
from footfall.operators.grouping import count_by

# Sort order for spans with the same start. The last kind comes from the Markov models.
SECRET_KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_STRING = "[0-9a-f]{24,}"

ALPHABET = string.ascii_letters + string.digits + "+/_-"
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_ALPHABET_SIZE = len(ALPHABET)
# Windows overlap by one character so that every transition falls in exactly one window.
_WINDOW_PATTERN = "(?s)(?=(.{2,1025})).{1,1024}"

# Interpolation weights for the bigram, unigram and uniform probability estimates.
_SMOOTHING = (0.75, 0.2, 0.05)
_SPANS_SCHEMA = "array<struct<start: int, kind: int, end: int>>"
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log ratios, log P(b | a, random) - log P(b | a, ordinary).

    Indexed by ``66 * a + b``, where ``a`` and ``b`` are positions in ``ALPHABET``.
    """

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, candidate: Column) -> Column:
        """Return the log-likelihood ratio (random vs. identifier) of the whole string, in nats.

        Transitions use far more memory than the text, so they are generated one window at a time.
        """
        ratio_table = F.lit(np.array(self.log_ratios))

        def add_window_score(score: Column, window: Column) -> Column:
            return F.aggregate(
                _encode_transitions(window), score, lambda acc, i: acc + ratio_table[i]
            )

        windows = F.regexp_extract_all(candidate, F.lit(_WINDOW_PATTERN), 1)
        return F.aggregate(windows, F.lit(0.0), add_window_score)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models to the ``sample`` strings, labelled by ``is_random``.

    Transitions are counted in Spark, so at most 2 * 66 * 66 counts are needed. Rows with nulls and
    characters outside ``ALPHABET`` are ignored. A model trained on no samples detects nothing.
    """
    transitions = samples.select(
        "is_random", F.explode(_encode_transitions(F.col("sample"))).alias("step")
    )
    counts = count_by(transitions, "is_random", "step").collect()
    random_log_probs, ordinary_log_probs = (
        _log_probabilities(
            Counter(
                {transition: n for label, transition, n in counts if label is target}
            )
        )
        for target in (True, False)
    )
    return RandomnessModel(
        tuple(round(a - b, 4) for a, b in zip(random_log_probs, ordinary_log_probs))
    )


def build_labelled_samples(documents: DataFrame, max_documents: int = 200) -> DataFrame:
    """Build training data for ``train_randomness_model`` from at most ``max_documents`` documents.

    Negative samples are identifiers built from the corpus's words and numbers in common naming
    styles. Positive samples are hashes of the same words in common key encodings.
    """
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    word_pattern = F.lit(r"(?U)\b(?:[A-Z]?[a-z]{1,20}|[0-9]{1,20})\b")
    words = F.array_distinct(F.regexp_extract_all("text", word_pattern, 0))
    pairs = let(
        words,
        lambda arr: F.transform(arr, lambda word, i: F.array(word, F.get(arr, i + 1))),
    )
    sampled_pairs = bounded_sample(texts, max_documents, "doc_id").select(
        F.explode(pairs).alias("pair")
    )
    repartitioned = sampled_pairs.repartition(
        documents.sparkSession.sparkContext.defaultParallelism
    )
    parts = repartitioned.selectExpr(
        "pair[0] AS first",
        "lower(coalesce(pair[1], pair[0])) AS second",
        "string(pmod(xxhash64(pair), 100000000)) AS number",
        "pmod(hash(pair), 40) AS style",
        "sha(array_join(pair, ' ')) AS hex",
    ).withColumn("base64", F.expr("rtrim('=', base64(unhex(hex)))"))
    return parts.selectExpr("""stack(2,
            array(
                first || '_' || second, first || '-' || second, '/' || first || '/' || second,
                first || initcap(second), initcap(first) || initcap(second),
                upper(first || '_' || second), first || left(number, 2) || '_' || second,
                first || substr('_-/', style % 3 + 1, 1) || number || '-' || left(number, 2)
            )[style % 8], false,
            array(
                hex, base64, translate(base64, '+/', '-_'), upper(translate(base64, '+/', '')),
                concat_ws('-', left(hex, 8), substr(hex, 9, 4), substr(hex, 13, 4), right(hex, 12))
            )[style % 5], true
        ) AS (sample, is_random)""")


def find_secret_spans(
    text: Column | str,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 8.0,
    with_names: bool = False,
) -> Column:
    """Return the spans of all secrets in the text, sorted by start and kind. Spans may overlap.

    'assign' is the value assigned to a password, secret, token or key, 'access' a cloud access key,
    and 'hex' a long hexadecimal string. 'random' is a run of at least ``min_length`` characters of
    ``ALPHABET`` whose log-likelihood ratio is at least ``min_log_ratio``, even if a regex also
    matches it. Null or empty text yields no spans. Runtime is roughly linear in the text length.

    ``with_names`` extends 'assign' spans to the whole assignment, including the name, for use in
    reports. Leave it off for redaction so that only the value is replaced.
    """
    candidate_pattern = f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{{min_length:d},}}"

    def has_min_length(value: Column) -> Column:
        return F.length(value) >= MIN_ASSIGNED_LENGTH

    def is_random(candidate: Column) -> Column:
        return model.log_likelihood_ratio(candidate) >= min_log_ratio

    def find_spans(sanitized: Column) -> Column:
        spans = F.concat(
            _find_pattern_spans(
                sanitized,
                "assign",
                ASSIGNMENT,
                2,
                has_min_length,
                whole_match=with_names,
            ),
            _find_pattern_spans(sanitized, "access", ACCESS_KEY),
            _find_pattern_spans(sanitized, "hex", HEX_STRING),
            _find_pattern_spans(sanitized, "random", candidate_pattern, 0, is_random),
        )
        return F.transform(F.sort_array(spans), _with_kind_name)

    return let(sanitize_text(text), find_spans)


def redact(
    text: Column | str, spans: Column, placeholder: str = "[REDACTED]"
) -> Column:
    """Replace each span with ``placeholder``, merging overlapping and adjacent spans.

    ``spans`` must be sorted by start. Text without spans, including null, is returned unchanged.
    """

    def rebuild_text(
        span_array: Column, max_ends: Column, utf32_bytes: Column
    ) -> Column:
        def build_segment(max_end: Column, i: Column) -> Column:
            next_start = F.get(span_array, i + 1).start
            num_bytes = 4 * (
                F.coalesce(next_start, (F.length(utf32_bytes) / 4).cast("int"))
                - max_end
            )
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            gap_bytes = F.concat(
                F.lit(_UTF32_BOM), F.substring(utf32_bytes, 4 * max_end + 1, num_bytes)
            )
            is_range_end = next_start.isNull() | (next_start > max_end)
            return F.when(
                is_range_end,
                F.concat(F.lit(placeholder), F.decode(gap_bytes, "UTF-32")),
            )

        prefix = F.left(sanitize_text(text), span_array[0].start)
        return F.concat(prefix, F.array_join(F.transform(max_ends, build_segment), ""))

    def replace_spans(span_array: Column) -> Column:
        max_ends = cumulative_max(F.transform(span_array, lambda span: span.end))
        # UTF-32 is fixed-width, so substrings can be located without scanning from the start.
        utf32_bytes = F.encode(sanitize_text(text), "UTF-32")
        redacted = let(
            max_ends,
            lambda ends: let(
                utf32_bytes, lambda data: rebuild_text(span_array, ends, data)
            ),
        )
        original = F.col(text) if isinstance(text, str) else text
        return F.when(F.size(span_array) > 0, redacted).otherwise(original)

    return let(spans, replace_spans)


def _find_pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    group: int = 0,
    predicate=F.isnotnull,
    whole_match: bool = False,
) -> Column:
    """Return the span of capture ``group`` in each leftmost match where it satisfies ``predicate``.

    The group must end where the match ends. With ``whole_match``, the span covers the entire match,
    but ``predicate`` is still applied to the group.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = cumulative_sum(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        spans = F.filter(
            F.zip_with(matches, ends, build_span), lambda span: span.isNotNull()
        )
        return F.when(F.size(matches) > 0, spans.cast(_SPANS_SCHEMA)).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    def build_span(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        start = end - F.length(match if whole_match else value)
        return F.when(
            predicate(value), F.struct(start, F.lit(SECRET_KINDS.index(kind)), end)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _with_kind_name(span: Column) -> Column:
    kind = F.lit(list(SECRET_KINDS))[span.kind]
    return F.struct(
        kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
    )


def _encode_transitions(text: Column) -> Column:
    """Encode each pair of adjacent ``ALPHABET`` characters as ``66 * a + b``."""

    def alphabet_index(pair: Column, position: int) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(pair, position, 1)) - 1

    pairs = F.regexp_extract_all(text, F.lit(f"(?=({_KEY_CHARACTER}{{2}}))"), 1)
    return F.transform(
        pairs,
        lambda pair: alphabet_index(pair, 1) * _ALPHABET_SIZE + alphabet_index(pair, 2),
    )


def _log_probabilities(counts: Counter[int]) -> list[float]:
    """Return smoothed log P(b | a). Both ``counts`` and the result are indexed by ``66 * a + b``."""
    source_counts = Counter()
    target_counts = Counter()
    total = counts.total()
    for transition, count in counts.items():
        source_counts[transition // _ALPHABET_SIZE] += count
        target_counts[transition % _ALPHABET_SIZE] += count

    def smoothed_probability(transition: int) -> float:
        uniform = 1 / len(ALPHABET)
        unigram = (
            target_counts[transition % _ALPHABET_SIZE] / total if total else uniform
        )
        source_count = source_counts[transition // _ALPHABET_SIZE]
        estimates = (
            counts[transition] / source_count if source_count else unigram,
            unigram,
            uniform,
        )
        return sum(weight * estimate for weight, estimate in zip(_SMOOTHING, estimates))

    return [
        math.log(smoothed_probability(transition))
        for transition in range(_ALPHABET_SIZE**2)
    ]


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the regex-matched spans."""
    documents = datasets.documents(spark, data_dir)
    model = train_randomness_model(build_labelled_samples(documents))
    findings = documents.select(
        "doc_id", find_secret_spans("text", model, with_names=True).alias("spans")
    )
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    regex_spans = "filter(spans, s -> s.kind != 'random')"
    return findings.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{k}'))) AS n_{k}"
            for k in SECRET_KINDS[:-1]
        ),
        f"sha2({format_spans(regex_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
