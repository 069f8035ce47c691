"""Tests for the quality classifier. Both the low- and high-quality texts are synthetic."""

from __future__ import annotations

import shutil
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import batches, datasets, quality
from footfall.llm.quality import (
    is_held_out,
    line_scores,
    quality_score,
    quality_scores,
    train_quality_model,
)
from tests.llm.corpus import (
    make_documents_df,
    prose,
    evaluate_column,
    with_conflicting_columns,
)
from tests.samples import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int) -> str:
    text = prose(seed)
    return [text.upper().replace(" ", "!! "), text.replace(" ", " | "), "buy " * 200][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    low_quality_rows = [
        (doc_id, f"{prose(-doc_id, 8)}\n{junk(doc_id)}") for doc_id in range(60)
    ]
    rows = [
        *low_quality_rows,
        *low_quality_rows[:3],
        *((doc_id, prose(doc_id)) for doc_id in range(60, 200)),
    ]
    rows += [(200, None), (201, ""), (None, "no id")]
    labels = [(doc_id, int(60 <= doc_id < 200)) for doc_id in range(203)]
    labels += [(0, None), (None, 1), (1, 0), (1, 1), (60, 0)]
    labels_df = with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA))
    return train_quality_model(make_documents_df(spark, rows), labels_df)


def test_learns_line_labels_from_document_labels(spark, model):
    good_line, bad_line = (
        text.replace("\n", " ") for text in (prose("new", 30), junk(999))
    )
    (scores,) = evaluate_column(
        spark, ["\n".join([good_line, bad_line, bad_line])], line_scores("text", model)
    )
    assert [score > 0.5 for score in scores] == [True, False, False]


def test_tail_of_long_text_is_weighted_by_length(spark, model):
    prefix = prose("start", 20_000)
    texts = [f"{prefix}\n{junk(300)}", "\n".join([prefix, *map(junk, range(600))])]
    mostly_good_score, mostly_bad_score = evaluate_column(
        spark, texts, quality_score("text", model)
    )
    assert mostly_good_score > 0.9 and mostly_bad_score < 0.1


def test_line_wrapping_does_not_change_prediction(spark, model):
    texts = [prose("wrapped", 30_000), *map(junk, range(300, 303))]
    rewrapped = [
        text.replace("\n", separator) for separator in (" ", "\n\n") for text in texts
    ]
    predictions = evaluate_column(spark, rewrapped, quality_score("text", model) >= 0.5)
    assert predictions == [True, False, False, False] * 2


def test_edge_case_texts_get_valid_scores(spark, model):
    texts = [
        None,
        "",
        prose(1),
        prose(1),
        "\n" * 5000,
        " ",
        "😀\x00\r\n中文",
        "a" * 10**6,
    ]
    scores = evaluate_column(spark, texts, quality_score("text", model))
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] < 0.5 and scores[2] == scores[3]
    assert evaluate_column(spark, [], quality_score("text", model)) == []


def test_chunked_scoring_matches_unchunked_with_less_memory(model, monkeypatch):
    texts = pa.array([prose(1) + "\n" * 50_000 + prose(1)])
    char_classes = quality._build_character_classes()
    unchunked, _ = quality.featurize_lines(texts, char_classes)
    feature_bytes = unchunked.features.nbytes
    expected = model.lines.marginals(unchunked)

    monkeypatch.setattr(batches, "BYTES_PER_STEP", 1 << 16)
    tracemalloc.start()
    actual = model.lines.marginals(quality.featurize_lines(texts, char_classes)[0])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (actual == expected).all()
    assert peak_bytes < feature_bytes / 2


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], 0), ([(0, 1)], 1), ([(0, 0)], -1)]
)
def test_training_handles_empty_or_single_class_labels(spark, labels, verdict):
    documents_df = make_documents_df(spark, [(0, prose(0))])
    model = train_quality_model(documents_df, make_df(spark, labels, LABELS_SCHEMA))
    sign_col = F.signum(quality_score("text", model) - 0.5)
    assert evaluate_column(spark, [prose(1)], sign_col) == [verdict]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = datasets.labels(spark, sample_dir)
    scored_df = quality_scores(spark, sample_dir)
    held_out_pdf = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert held_out_pdf.groupby("quality").size().min() >= 10
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.98

    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flipped_label = F.when(
        is_held_out(labels_df.doc_id), 1 - labels_df.quality
    ).otherwise(labels_df.quality)
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted_rows(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)
