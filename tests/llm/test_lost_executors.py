"""Tests that operators with shuffles recover from repeated loss of shuffle data."""

from __future__ import annotations

import pytest

import corpus_pipeline
from footfall.llm.chat import rotated_conversations
from footfall.llm.search import highest_inner_products
from footfall.llm.simhash import near_duplicates
from tests.losses import assert_recovers_from_shuffle_loss

QUERIES = [
    highest_inner_products,
    near_duplicates,
    rotated_conversations,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_same_rows_after_shuffle_loss(spark, sample_dir, tmp_path, query):
    assert_recovers_from_shuffle_loss(spark, lambda: query(spark, sample_dir), tmp_path)
