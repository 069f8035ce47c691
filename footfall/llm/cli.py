"""Run one corpus operator from a Parquet table to a new one. An existing output is refused."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from footfall.llm import (
    automaton,
    counting,
    extraction,
    fingerprints,
    packing,
    quality,
    secrets,
)
from footfall.llm.chat import rotate_perspectives
from footfall.llm.search import PivotIndex, quantize
from footfall.llm.simhash import drop_near_duplicates
from footfall.llm.vocabulary import load_vocabulary
from footfall.scratch import scratch_scope
from footfall.session import get_or_create_session

Command = Callable[[DataFrame, Namespace], DataFrame]


def extract(pages: DataFrame, options: Namespace) -> DataFrame:
    """Take the main text out of web pages (page_id, url, html)."""
    examples = pages.sparkSession.read.parquet(options.examples)
    return extraction.extract_articles(pages, extraction.train_extractor(examples))


def score(documents: DataFrame, options: Namespace) -> DataFrame:
    """Add the probability that a document is good, as the column score."""
    labels = documents.sparkSession.read.parquet(options.labels)
    model = quality.train_quality_model(documents, labels)
    return documents.withColumn("score", quality.quality_score("text", model))


def fingerprint(documents: DataFrame, options: Namespace) -> DataFrame:
    """Add I-Match signatures, as the column signatures."""
    lexicon = fingerprints.build_lexicon(documents, options.min_idf, options.max_idf)
    return fingerprints.with_signatures(documents, lexicon)


def deduplicate(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(documents, options.shingle_words, options.max_distance)


def redact(documents: DataFrame, options: Namespace) -> DataFrame:
    """Put a placeholder for every secret in the column text."""
    model = secrets.train_randomness_model(secrets.build_labelled_samples(documents))
    spans = secrets.find_secret_spans("text", model)
    return documents.withColumn(
        "text", secrets.redact("text", spans, options.placeholder)
    )


def count(documents: DataFrame, options: Namespace) -> DataFrame:
    """Add the number of tokens, as the column n_tokens."""
    vocabulary = load_vocabulary(options.tokenizer)
    return documents.withColumn("n_tokens", counting.count_tokens("text", vocabulary))


def encode(documents: DataFrame, options: Namespace) -> DataFrame:
    """Put token ids, as the column ids, in the place of the column text."""
    vocabulary = load_vocabulary(options.tokenizer)
    return documents.withColumn("ids", automaton.encode("text", vocabulary)).drop(
        "text"
    )


def decode(encoded: DataFrame, options: Namespace) -> DataFrame:
    """Put the column text in the place of the column ids."""
    vocabulary = load_vocabulary(options.tokenizer)
    return encoded.withColumn("text", automaton.decode("ids", vocabulary)).drop("ids")


def pack(documents: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    vocabulary = load_vocabulary(options.tokenizer)
    return packing.pack(documents, vocabulary, options.end_id, options.capacity)


def search(embeddings: DataFrame, options: Namespace) -> DataFrame:
    """Find each query's highest inner products among vectors (vec_id, embedding)."""
    queries = quantize(embeddings.sparkSession.read.parquet(options.queries))
    return PivotIndex(quantize(embeddings)).search(queries, options.top)


def rotate(messages: DataFrame, options: Namespace) -> DataFrame:
    """Render conversations (conv_id, turn, role, text) from the side of each participant."""
    return rotate_perspectives(messages)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m footfall.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Command, *, tokenizes: bool = False) -> Callable[..., object]:
        own = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        own.add_argument(
            "input", help="a Parquet table; documents have doc_id and text"
        )
        own.add_argument("output", help="a folder that doesn't exist yet")
        if tokenizes:
            where = "a JSON file in $TOKENIZER_DIR, or its absolute path"
            own.add_argument("--tokenizer", required=True, help=where)
        return own.add_argument

    option = command(extract)
    option(
        "--examples",
        required=True,
        help="pages (html) with their known main text (text)",
    )
    option = command(score)
    option(
        "--labels", required=True, help="verdicts on some documents (doc_id, quality)"
    )
    option = command(fingerprint)
    option("--min-idf", type=float, default=2.0, help="commoner terms are left out")
    option("--max-idf", type=float, default=9.0, help="rarer terms are left out")
    option = command(deduplicate)
    option(
        "--shingle-words", type=int, default=4, help="words that are hashed together"
    )
    option(
        "--max-distance",
        type=int,
        default=4,
        help="bits in which near duplicates may differ",
    )
    option = command(redact)
    option("--placeholder", default="[REDACTED]", help="what stands for a secret")
    for run in (count, encode, decode):
        command(run, tokenizes=True)
    option = command(pack, tokenizes=True)
    option("--end-id", type=int, required=True, help="the id that ends every document")
    option("--capacity", type=int, default=4096, help="tokens in a sequence")
    option = command(search)
    option(
        "--queries", required=True, help="the vectors to search for (vec_id, embedding)"
    )
    option("--top", type=int, default=5, help="matches for each query")
    command(rotate)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name, by default those of the process."""
    options = _build_parser().parse_args(arguments)
    rows = get_or_create_session().read.parquet(options.input)
    with scratch_scope():
        options.run(rows, options).write.parquet(options.output, mode="errorifexists")
