"""Tests that task functions are pickled by value, so executors can load them without this package."""

from __future__ import annotations

import pickle
import subprocess
import sys

from pyspark import Broadcast, cloudpickle

from footfall.llm import (
    automaton,
    counting,
    datasets,
    packing,
    quality,
    search,
    simhash,
)
from footfall.llm.extraction import extract_main_text, train_extractor
from footfall.llm.fingerprints import build_lexicon, with_signatures
from footfall.llm.vocabulary import BYTE_VOCABULARY, load_vocabulary
from tests.samples import make_df

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys
sys.modules["footfall"] = None
for payload in pickle.load(sys.stdin.buffer):
    pickle.loads(payload)
"""


def test_task_functions_unpickle_without_package(spark, sample_dir, monkeypatch):
    payloads, original_dumps = [], cloudpickle.dumps

    def dumps_spy(value, protocol):
        payload = original_dumps(value, protocol)
        # A large function is pickled, then pickled again as a Broadcast handle only a task can load.
        if not isinstance(value, Broadcast):
            payloads.append(payload)
        return payload

    monkeypatch.setattr(cloudpickle, "dumps", dumps_spy)
    for query in (
        automaton.token_round_trips,
        counting.token_counts,
        packing.packed_pieces,
    ):
        query(spark, sample_dir)
    for query in (
        quality.quality_scores,
        search.highest_inner_products,
        simhash.near_duplicates,
    ):
        query(spark, sample_dir)
    documents_df = datasets.documents(spark, sample_dir)
    with_signatures(documents_df, build_lexicon(documents_df))
    automaton.decode("ids", load_vocabulary(BYTE_VOCABULARY))
    extract_main_text(
        "html", train_extractor(make_df(spark, [], "html string, text string"))
    )

    assert len(payloads) >= 12
    command = [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT]
    subprocess.run(command, input=pickle.dumps(payloads), check=True, timeout=300)
