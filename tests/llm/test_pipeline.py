"""Tests for the document-to-sequence pipeline. The password and low-quality text are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.llm import datasets
from footfall.llm.vocabulary import WORD_VOCABULARY
from tests.llm.corpus import make_documents_df, reference_token_ids, prose
from tests.samples import collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, prose(3, 50_000)),
    *[(4, prose(4))] * 2,
    (None, prose(5)),
]


def make_pipeline_input_df(spark, rows):
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return make_documents_df(spark, rows).withColumns(metadata_columns)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_preserves_clean_rows_and_schema(spark, sample_dir, name, rows):
    input_df = make_pipeline_input_df(spark, rows)
    output_df = STAGES[name](spark, input_df, sample_dir)
    assert output_df.dtypes == input_df.dtypes
    assert (
        set(collect_sorted_rows(input_df.filter("n_chars > 0")))
        <= set(collect_sorted_rows(output_df))
        <= set(collect_sorted_rows(input_df))
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_packing_stage_packs_every_row(spark, sample_dir, rows):
    pieces_df = STAGES["packing"](
        spark, make_pipeline_input_df(spark, rows), sample_dir
    )
    assert pieces_df.filter("start = 0").count() == len(rows)


def test_pipeline_applies_every_stage(spark, sample_dir, tmp_path):
    clean_text = prose("clean", 2000)
    secret_context = prose("leaky", 300)
    injected_texts = [
        clean_text,
        clean_text,
        f"{clean_text} More.",
        clean_text.upper().replace(" ", "!! "),
    ]
    injected_texts += [f"{secret_context} password=hunter2hunter2"]
    injected_df = make_pipeline_input_df(spark, enumerate(injected_texts, 10**6))
    corpus_df = datasets.documents(spark, sample_dir).unionByName(
        injected_df, allowMissingColumns=True
    )
    corpus_df.write.parquet(str(tmp_path / "documents.parquet"))
    datasets.labels(spark, sample_dir).write.parquet(str(tmp_path / "labels.parquet"))

    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    tokens_per_doc = dict(
        collect_sorted_rows(pieces_df.groupBy("doc_id").sum("length"))
    )
    clean_tokens, redacted_tokens = reference_token_ids(
        WORD_VOCABULARY, [clean_text, f"{secret_context} password=[REDACTED]"]
    )
    expected = {10**6: len(clean_tokens) + 1, 10**6 + 4: len(redacted_tokens) + 1}
    assert {
        doc_id: size for doc_id, size in tokens_per_doc.items() if doc_id >= 10**6
    } == expected
    low_quality_ids = collect_sorted_rows(
        datasets.labels(spark, sample_dir).filter("quality = 0").select("doc_id")
    )
    assert not any(doc_id in tokens_per_doc for (doc_id,) in low_quality_ids)
