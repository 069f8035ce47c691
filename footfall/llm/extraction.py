"""Extract the main text of web pages using a conditional random field (CRF) over leaf blocks.

Block features come from the block's text, the tags and names of its ancestors, and the
distribution of the page's prose across them. The CRF is trained on pages with known main text, and
Viterbi decoding jointly labels all blocks of a page as article or boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import crf
from footfall.llm.batches import map_texts, sanitize_text
from footfall.llm.block_features import block_features
from footfall.llm.blocks import Page
from footfall.llm.sampling import bounded_sample, limit_to_budget

SEPARATOR = "\n\n"

# Estimated feature memory per block during training. A page's tag count bounds its block count.
_BYTES_PER_TAG = 256
_BLOCKS_PER_CHUNK = 1024


def train_extractor(
    pages: DataFrame, max_pages: int = 600, max_bytes: int = 64 << 20
) -> crf.ChainModel:
    """Train an extraction model on ``pages`` with input ``html`` and expected ``text`` columns.

    The model is fitted to a sample of whole pages, limited to ``max_pages`` and ``max_bytes``. Rows
    with a null in either column are ignored. A model trained on no pages extracts nothing.
    """
    labeled_df = pages.dropna(subset=["html", "text"])
    sanitized_df = labeled_df.select(
        sanitize_text("html").alias("html"), sanitize_text("text").alias("text")
    )
    tag_count = F.regexp_count("html", F.lit("<")).cast("long") + 1
    estimated_bytes = (
        F.octet_length("html") + F.octet_length("text") + _BYTES_PER_TAG * tag_count
    )
    sample_df = limit_to_budget(
        bounded_sample(sanitized_df, max_pages, "html"),
        estimated_bytes,
        max_bytes,
        "html",
    )
    examples = sample_df.collect()
    parsed_pages = [Page(html) for html, _ in examples]
    labels = [_labels(page, text) for page, (_, text) in zip(parsed_pages, examples)]
    return crf.fit(featurize_blocks(parsed_pages), np.concatenate([[], *labels]))


def extract_main_text(html: Column | str, model: crf.ChainModel) -> Column:
    """Return a page's article blocks in document order, separated by blank lines.

    Null pages, empty pages and pages with no article return an empty string. See ``blocks.Page``
    for how malformed markup is handled. There is no limit on page length or nesting depth.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        parsed_pages = [Page(html) for html in pages.to_pylist()]
        labels = iter(model.viterbi(featurize_blocks(parsed_pages)).tolist())
        article_blocks = (
            [block.text for block in page.blocks if next(labels)]
            for page in parsed_pages
        )
        return pa.array(map(SEPARATOR.join, article_blocks), pa.string())

    return map_texts(html, extract_batch, "string")


def extract_articles(pages: DataFrame, model: crf.ChainModel) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` per row, keeping duplicates."""
    articles_df = pages.select(
        "page_id", "url", extract_main_text("html", model).alias("text")
    )
    return articles_df.withColumn("n_chars", F.length("text").cast("long"))


def featurize_blocks(pages: list[Page]) -> crf.Chains:
    """Build one chain of blocks per page, computing features in bounded chunks."""

    def iter_feature_chunks() -> Iterator[np.ndarray]:
        # Yield an empty chunk first so the feature count is known even when there are no blocks.
        yield np.empty((0, len(next(block_features(Page("a block"))))))
        feature_rows = chain.from_iterable(map(block_features, pages))
        while chunk := list(islice(feature_rows, _BLOCKS_PER_CHUNK)):
            yield np.array(chunk, float)

    return crf.Chains(iter_feature_chunks, [len(page.blocks) for page in pages])


def _labels(page: Page, text: str) -> np.ndarray:
    """Return a mask of the blocks in ``text``, using context to disambiguate duplicate blocks."""
    expected_blocks = [" ".join(block.split()) for block in text.split(SEPARATOR)]
    matcher = SequenceMatcher(
        None, [block.text for block in page.blocks], expected_blocks, autojunk=False
    )
    labels = np.zeros(len(page.blocks), bool)
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = True
    return labels
