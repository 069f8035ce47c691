"""I-Match fingerprints with randomised lexicons.

The lexicon contains terms whose inverse document frequency (IDF) falls within a range: the most
common terms don't distinguish documents, and the rarest are typos and serial numbers. A signature
is the hash of a document's sorted, distinct lexicon terms. Changing one term changes the hash, so
additional signatures are computed over random lexicon subsets, some of which exclude that term
(Kolcz, Chowdhury and Alspector, "Improved robustness of signature-based near-replica detection via
lexicon randomization", 2004). Subsets decrease in size, so the smallest tolerate even large edits.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from footfall.llm.batches import run_start_mask, map_texts, sanitize_text
from footfall.operators.grouping import count_by, summarize
from footfall.operators.lookup import lookup_join
from footfall.scratch import Snapshot

# Fraction of the lexicon in each subset. The first subset is the full lexicon.
SUBSET_FRACTIONS = tuple(np.geomspace(1, 1 / 1024, 64).tolist())
# With fewer lexicon terms than this, unrelated texts would produce false matches.
MIN_TERMS = 5


@dataclass
class Lexicon:
    """A snapshot of the hashes (``term``) of all terms within the IDF range.

    Lexicons of up to ``max_sent_terms`` terms (8 bytes each) are sent to the tasks. Larger
    lexicons are applied with a join.
    """

    terms: Snapshot
    max_sent_terms: int = 4_000_000

    @cached_property
    def hashes(self) -> np.ndarray | None:
        """All term hashes, or None if there are more than ``max_sent_terms``."""
        if self.terms.rows.count() > self.max_sent_terms:
            return None
        return self.terms.rows.toArrow()["term"].to_numpy()


def build_lexicon(
    documents: DataFrame, min_idf: float = 2.0, max_idf: float = 9.0
) -> Lexicon:
    """Build a lexicon of the terms with an IDF between ``min_idf`` and ``max_idf``.

    IDF is ln(rows / rows whose ``text`` contains the term), counting duplicate and null rows.
    Regardless of corpus size, the lexicon has at most e ** max_idf times as many terms as the
    average document.
    """
    num_documents = documents.count()
    frequencies_df = count_by(
        documents.select(F.explode(extract_term_hashes("text")).alias("term")), "term"
    )
    in_idf_range = F.col("value").between(
        num_documents * math.exp(-max_idf), num_documents * math.exp(-min_idf)
    )
    return Lexicon(Snapshot(frequencies_df.where(in_idf_range).select("term")))


def extract_term_hashes(text: Column | str) -> Column:
    """Return sorted, distinct word hashes, after trimming outer punctuation and lowercasing."""
    return map_texts(text, _extract_term_hashes_batch, "array<long>")


def with_signatures(
    documents: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    output_col: str = "signatures",
) -> DataFrame:
    """Add an ``output_col`` array with one signature of the full text per lexicon subset.

    A signature is null if the text has no terms in that subset. A text with fewer than
    ``MIN_TERMS`` lexicon terms gets only the first signature, a hash of the text itself, so it
    matches only exact duplicates. Null text is treated as empty. All rows and other columns are
    preserved; an existing ``output_col`` is replaced.
    """
    sanitized_text = sanitize_text(text_col)
    fallback_signatures = F.array(
        F.xxhash64(sanitized_text), *[F.lit(None)] * (len(SUBSET_FRACTIONS) - 1)
    )
    if lexicon.hashes is not None:
        lexicon_index = pd.Index(lexicon.hashes)
        signatures = map_texts(
            text_col,
            lambda texts: _compute_signatures(
                _extract_term_hashes_batch(texts, lexicon_index)
            ),
            "array<long>",
        )
        return documents.withColumn(
            output_col, F.coalesce(signatures, fallback_signatures)
        )

    digest = F.unhex(F.sha2(sanitized_text, 256)).alias("digest")
    terms_df = documents.select(digest, extract_term_hashes(text_col).alias("terms"))
    matched_terms_df = lookup_join(
        terms_df.selectExpr("digest", "explode(terms) AS term"), lexicon.terms, ["term"]
    )
    term_sets_df = summarize(
        matched_terms_df, ["digest"], terms="sort_array(collect_set(term))"
    )
    signatures_df = term_sets_df.select(
        "digest",
        F.arrow_udf(_compute_signatures, "array<long>")("terms").alias("found"),
    )
    keyed_df = documents.select(
        digest, F.struct("*").alias("row"), fallback_signatures.alias("own")
    )
    output_row = (
        F.col("row")
        .withField(f"`{output_col}`", F.coalesce("found", "own"))
        .alias("row")
    )
    return (
        lookup_join(keyed_df, signatures_df, ["digest"], "left")
        .select(output_row)
        .select("row.*")
    )


def signature_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching signatures, ignoring subsets where both are null."""

    def count_where(predicate) -> Column:
        return F.size(F.filter(F.zip_with(first, second, predicate), lambda x: x))

    return count_where(lambda a, b: a == b) / count_where(
        lambda a, b: F.coalesce(a, b).isNotNull()
    )


def format_signatures(signatures: Column | str) -> Column:
    """Format signatures as a dot-separated hexadecimal string."""
    return F.lower(F.array_join(F.transform(signatures, lambda x: F.hex(x)), ".", ""))


def _extract_term_hashes_batch(
    texts: pa.Array, lexicon: pd.Index | None = None
) -> pa.Array:
    words = pc.utf8_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    normalized = pc.utf8_lower(pc.ascii_trim(encoded.dictionary, string.punctuation))
    word_bytes = normalized.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64).view(np.int64)
    terms, term_indices = np.unique(hashes, return_inverse=True)
    keep_mask = (
        word_bytes.astype(bool) if lexicon is None else lexicon.get_indexer(hashes) >= 0
    )

    # Encode each (text, term) pair as a composite key that sorts by text, then by term.
    codes = encoded.indices.to_numpy()
    stride = max(len(terms), 1)
    keys = np.repeat(np.arange(len(texts)) * stride, words.value_lengths().to_numpy())
    keys = np.sort((keys + term_indices[codes])[keep_mask[codes]])
    keys = keys[run_start_mask(keys)]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * stride)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), terms[keys % stride])


def _compute_signatures(terms: pa.Array) -> pa.Array:
    """Return signatures for each sorted lexicon term list, or null below ``MIN_TERMS`` terms."""
    hashes = terms.flatten().to_numpy().view(np.uint64)
    offsets = terms.offsets.to_numpy() - terms.offsets[0].as_py()
    signatures = np.empty((len(terms), len(SUBSET_FRACTIONS)), np.uint64)
    null_mask = np.empty(signatures.shape, bool)
    for subset, fraction in enumerate(SUBSET_FRACTIONS):
        # Multiplying by a random odd number permutes the hashes differently for each subset.
        permuted_hashes = hashes * np.uint64(xxh3_64_intdigest(b"", subset) | 1)
        member_indices = np.flatnonzero(
            permuted_hashes <= np.uint64(int(fraction * 2**64) - 1)
        )
        subset_hashes = hashes[member_indices].data
        subset_offsets = np.searchsorted(member_indices, offsets)
        term_lists = map(
            subset_hashes.__getitem__,
            map(slice, subset_offsets[:-1].tolist(), subset_offsets[1:].tolist()),
        )
        signatures[:, subset] = np.fromiter(
            map(xxh3_64_intdigest, term_lists), np.uint64
        )
        null_mask[:, subset] = np.diff(subset_offsets) == 0
    return pa.ListArray.from_arrays(
        np.arange(len(terms) + 1, dtype=np.int32) * len(SUBSET_FRACTIONS),
        pa.array(signatures.view(np.int64).ravel(), mask=null_mask.ravel()),
        mask=pa.array(np.diff(offsets) < MIN_TERMS),
    )
