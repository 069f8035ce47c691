"""Tests for secret scanning. All keys and passwords are synthetic and grant no access."""

from __future__ import annotations

import re
import string
from hashlib import sha256
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from footfall.llm import arrays, datasets
from footfall.llm.secrets import (
    ALPHABET,
    SECRET_KINDS,
    build_labelled_samples,
    redact,
    secret_findings,
    find_secret_spans,
    train_randomness_model,
)
from tests.llm.corpus import make_documents_df, prose, evaluate_column
from tests.samples import make_df, collect_sorted_rows

ACCESS = "AKIA" + "W4UC" * 4
HEX = "0f9e8d7c" * 3
RANDOM = "x7Kq9ZtR2mWv8LpB4nYc"
TEXT_FRAGMENTS = [ACCESS, ACCESS[:-1], HEX, HEX[1:], RANDOM, *"=:\"' \n.=:", "  "]
TEXT_FRAGMENTS += "Token api_key PASSWD ſecret é 😀 abc12".split()


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_randomness_model(
        build_labelled_samples(datasets.documents(spark, sample_dir))
    )


def find_regex_spans(text: str, with_names: bool = False) -> list[tuple[str, int, int]]:
    name_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", name_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
    ]
    rules += [("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    spans = [
        (kind, *match.span(0 if with_names else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def test_spans_and_redaction_match_python_reference(spark, model):
    rng = Random(0)
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    texts = [
        None,
        "",
        "token=token: abcdefgh",
        f"{HEX}{bom}x",
        f"é password={HEX} " * 5000,
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=14)) for _ in range(400)] * 2
    spans_col = find_secret_spans("text", model)
    results = evaluate_column(
        spark, texts, F.struct(spans_col, redact("text", spans_col, "#"))
    )
    for text, (spans, redacted) in zip(texts, results):
        assert [tuple(s) for s in spans if s.kind != "random"] == find_regex_spans(
            text or ""
        )
        assert spans == sorted(
            spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
        )
        secret_offsets = {i for span in spans for i in range(span.start, span.end)}
        masked = "".join(
            "#" if i in secret_offsets else char for i, char in enumerate(text or "")
        )
        assert redacted == (None if text is None else re.sub("#+", "#", masked))


def test_randomness_model_detects_key_with_unknown_format(spark, model):
    (spans,) = evaluate_column(
        spark, [f"use {RANDOM} or {ACCESS}"], find_secret_spans("text", model)
    )
    assert list(map(tuple, spans)) == [
        ("random", 4, 24),
        ("access", 28, 48),
        ("random", 28, 48),
    ]


def test_log_likelihood_ratio_counts_each_transition_once(spark, model):
    sequences = [
        Random(n).choices(range(len(ALPHABET)), k=n)
        for n in (0, 1, 2, 1024, 1025, 1026, 9000)
    ]
    texts = ["".join(ALPHABET[i] for i in sequence) for sequence in sequences]
    expected = [
        sum(model.log_ratios[a * len(ALPHABET) + b] for a, b in pairwise(sequence))
        for sequence in sequences
    ]
    assert evaluate_column(
        spark, texts, model.log_likelihood_ratio(F.col("text"))
    ) == pytest.approx(expected)


def test_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    alphabets += [string.ascii_lowercase + string.digits, "0123456789abcdef"]
    keys = [
        "".join(rng.choices(alphabet, k=22))
        for alphabet in alphabets
        for _ in range(100)
    ]
    namespaces = (F, pytest, type(spark), type(spark.range(0)), re, string)
    identifiers = sorted(
        {name for namespace in namespaces for name in dir(namespace) if len(name) >= 16}
    )
    flagged = evaluate_column(
        spark, keys + identifiers, F.size(find_secret_spans("text", model)) > 0
    )
    assert len(identifiers) > 80
    assert sum(flagged[: len(keys)]) >= 0.95 * len(keys)
    assert sum(flagged[len(keys) :]) <= 0.02 * len(identifiers)


def test_training_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, None), (2, ""), (None, prose(0, 3000)), (3, "same"), (3, "same")]
    trained_model = train_randomness_model(
        build_labelled_samples(make_documents_df(spark, rows))
    )
    assert evaluate_column(
        spark, [RANDOM, prose(1)], F.size(find_secret_spans("text", trained_model))
    ) == [1, 0]

    invalid_samples = [(None, True), ("abc", None), ("é", False), ("", True)]
    untrained_model = train_randomness_model(
        make_df(spark, invalid_samples, "sample string, is_random boolean")
    )
    assert untrained_model == train_randomness_model(
        build_labelled_samples(make_documents_df(spark, []))
    )
    assert evaluate_column(
        spark, [RANDOM, HEX], F.size(find_secret_spans("text", untrained_model))
    ) == [0, 1]


def test_cumulative_sum_and_max_match_python_reference(spark):
    lists = [Random(size).choices(range(-9, 99), k=size) for size in range(20)]
    df = make_df(spark, enumerate(lists), "size int, n array<int>")
    actual = collect_sorted_rows(
        df.select("size", arrays.cumulative_sum(df.n), arrays.cumulative_max(df.n))
    )
    assert actual == [
        (len(values), [*accumulate(values)], [*accumulate(values, max)])
        for values in lists
    ]


def test_secret_findings_includes_name_in_assignment_span(spark, tmp_path):
    # These credentials are synthetic test data.
    cases = {
        None: "",
        "password=abc12": "",
        "token=token: abcdefgh": "",
        "password=abc123": "assign:0:15",
        "é😀 'API_KEY' : 'abc123' my_passwd=secret=abc123": "assign:4:22,assign:27:47",
        f'token = "{HEX}"': "assign:0:33,hex:9:33",
        f"Secret:{ACCESS}": "assign:0:27,access:7:27",
        f"{ACCESS}TOKEN={HEX}": "access:0:25,assign:20:50,hex:26:50",
    }
    make_documents_df(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = collect_sorted_rows(secret_findings(spark, str(tmp_path)))
    for (_, *counts, digest, spans), expected_spans in zip(
        findings, cases.values(), strict=True
    ):
        assert (
            ",".join(s for s in spans.split(",") if not s.startswith("random"))
            == expected_spans
        )
        assert counts == [expected_spans.count(kind) for kind in SECRET_KINDS[:3]]
        assert digest == sha256(expected_spans.encode()).hexdigest()


def test_secret_findings_scans_sample_corpus_without_udfs_or_shuffles(
    spark, sample_dir, capsys
):
    findings_df = secret_findings(spark, sample_dir)
    expected = []
    for doc_id, text in collect_sorted_rows(
        datasets.documents(spark, sample_dir).select("doc_id", "text")
    ):
        spans = find_regex_spans(text, with_names=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in SECRET_KINDS[:3])
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                bool(spans),
            )
        )
    assert (
        collect_sorted_rows(findings_df.withColumn("spans", findings_df.spans != ""))
        == expected
    )
    findings_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
