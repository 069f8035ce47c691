"""End-to-end CLI tests with Parquet input and output. Keys, pages and chat turns are synthetic."""

from __future__ import annotations

from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from footfall.llm.cli import main
from footfall.llm.vocabulary import BYTE_VOCABULARY
from tests.llm.corpus import reference_token_ids, prose

TEXTS = [prose(0), prose(0), f"{prose(1)} password=hunter22", None]
DOCUMENTS = [
    {"doc_id": n, "text": text, "source": "web"} for n, text in enumerate(TEXTS)
]
TOKENIZER_ARGS = ("--tokenizer", BYTE_VOCABULARY)


@pytest.fixture
def stored(tmp_path):
    """Return a function that writes rows to a new Parquet file and returns its path."""
    paths = (str(tmp_path / f"input-{i}.parquet") for i in count())

    def write_parquet(rows):
        pq.write_table(pa.Table.from_pylist(rows), path := next(paths))
        return path

    return write_parquet


@pytest.fixture
def run(spark, tmp_path, stored):
    """Return a function that runs a CLI command on rows and returns the sorted output rows."""

    def run_command(command, rows, *options, by="doc_id"):
        main([command, stored(rows), str(tmp_path / command), *options])
        return pq.read_table(tmp_path / command).sort_by(by).to_pylist()

    return run_command


def test_deduplicate_then_redact_removes_duplicates_and_secrets(run):
    cleaned = run("redact", run("deduplicate", DOCUMENTS), "--placeholder", "#")
    redacted = DOCUMENTS[2] | {"text": f"{prose(1)} password=#"}
    assert cleaned == [DOCUMENTS[0], redacted, DOCUMENTS[3]]


def test_fingerprint_signatures_match_only_for_duplicates(run):
    original, duplicate, other, _ = run("fingerprint", DOCUMENTS, "--min-idf", "0")
    assert original["signatures"] == duplicate["signatures"] != other["signatures"]


def test_count_encode_decode_and_pack_are_consistent(run):
    expected = reference_token_ids(BYTE_VOCABULARY, TEXTS)
    counts = run("count", DOCUMENTS, *TOKENIZER_ARGS)
    encoded = run("encode", DOCUMENTS, *TOKENIZER_ARGS)
    assert [row["n_tokens"] for row in counts] == list(map(len, expected))
    assert [row["ids"] for row in encoded] == expected
    assert run("decode", encoded, *TOKENIZER_ARGS)[:3] == DOCUMENTS[:3]

    pack_args = ("--end-id", "2", "--capacity", "64")
    sequences = run("pack", DOCUMENTS, *TOKENIZER_ARGS, *pack_args, by="sequence_id")
    lengths = [len(row["ids"]) // 4 for row in sequences]
    assert (max(lengths), sum(lengths)) == (64, sum(len(ids) + 1 for ids in expected))


def test_score_trains_on_provided_labels(run, stored):
    texts = [prose(n) if n % 2 else f"$$$ {n} ||| CLICK !!!\n" * 9 for n in range(30)]
    labels_path = stored([{"doc_id": n, "quality": n % 2} for n in range(20)])
    documents = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    scored = run("score", documents, "--labels", labels_path)
    assert [round(row["score"]) for row in scored] == [n % 2 for n in range(30)]


def test_extract_trains_on_provided_examples(run, stored):
    texts = [" ".join(prose(n, 40).split()) for n in range(12)]
    pages = [
        f"<nav><a href='/'>Home</a></nav><article><p>{text}</article>" for text in texts
    ]
    examples_path = stored(
        [{"html": html, "text": text} for html, text in zip(pages[1:], texts[1:])]
    )
    held_out_pages = [{"page_id": 1, "url": "/", "html": pages[0]}]
    (article,) = run(
        "extract", held_out_pages, "--examples", examples_path, by="page_id"
    )
    assert article["text"] == texts[0]


def test_search_reads_queries_from_separate_table(run, stored):
    vectors = [{"vec_id": n, "embedding": [n / 4, 1.0]} for n in range(5)]
    queries_path = stored([{"vec_id": 9, "embedding": [1.0, 0.0]}])
    results = run("search", vectors, "--queries", queries_path, "--top", "2", by="rank")
    assert [(row["query_id"], row["vec_id"]) for row in results] == [(9, 4), (9, 3)]


def test_existing_output_raises_and_is_not_overwritten(run, tmp_path):
    turns = [
        {"conv_id": 1, "turn": n, "role": role, "text": "Hi"}
        for n, role in enumerate("ab")
    ]
    assert [row["participant"] for row in run("rotate", turns, by="participant")] == [
        "a",
        "b",
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("rotate", turns[:1])
    assert pq.read_table(tmp_path / "rotate").num_rows == 2
