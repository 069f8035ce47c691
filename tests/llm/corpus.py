"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cache
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.samples import make_df

SYLLABLES = "an ble con de er for get in lo ma ne or pre ser tion un ver with".split()

# Names that the operators use for their internal and output columns.
CONFLICTING_COLUMNS = """score predicted spans fingerprint component_id least row identity terms digest ids
    pieces sequence_id vector pivot shard query part size message mask good _salt _spent""".split()


def prose(seed: object, num_words: int = 120) -> str:
    """Generate deterministic sentences of synthetic words, a few sentences per line."""
    rng = Random(str(seed))
    sentences = []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(4, 14))
        words = [
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
            for _ in range(sentence_length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= sentence_length
    return "".join(sentences).strip()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (``doc_id``, ``text``) rows and add all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def evaluate_column(spark: SparkSession, texts: Iterable[str | None], column) -> list:
    """Evaluate a column expression over ``text`` and return the results in input order."""
    rows = make_documents_df(spark, enumerate(texts)).select("doc_id", column).collect()
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


@cache
def library_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def reference_token_ids(file: str, texts: Iterable[str | None]) -> list[list[int]]:
    non_null_texts = [text or "" for text in texts]
    return [
        e.ids
        for e in library_tokenizer(file).encode_batch(
            non_null_texts, add_special_tokens=False
        )
    ]
