"""Command-line interface: ``python -m wardflow.llm COMMAND``.

Each command reads Parquet and writes to a new directory, so commands can be chained and never overwrite data.
A command's options are generated from the parameters of its function.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardflow.llm import (
    chat,
    neighbours,
    packing,
    pii,
    simhash,
    spotsigs,
    token_counts,
    token_files,
    toxicity,
)
from wardflow.llm.toxicity_training import train_toxicity_model
from wardflow.session import build_session


def learn_toxicity(
    spark: SparkSession, docs: str, labels: str, out: str, max_labelled: int = 200_000
) -> None:
    """Train a toxicity model on the labelled documents and save it."""
    train_toxicity_model(
        spark.read.parquet(docs), spark.read.parquet(labels), max_labelled
    ).save(spark, out)


def drop_toxic(
    spark: SparkSession, docs: str, model: str, out: str, threshold: float = 0.5
) -> None:
    """Keep the documents that a saved toxicity model scores below the threshold."""
    classifier = toxicity.ToxicityModel.load(spark, model)
    toxicity.drop_toxic(spark.read.parquet(docs), classifier, threshold).write.parquet(
        out
    )


def drop_duplicates(
    spark: SparkSession,
    docs: str,
    out: str,
    shingle_words: int = 3,
    max_distance: int = 3,
) -> None:
    """Keep one document from each group of near duplicates."""
    config = simhash.SimHash(shingle_words=shingle_words, max_distance=max_distance)
    simhash.drop_near_duplicates(spark.read.parquet(docs), config).write.parquet(out)


def group_similar(
    spark: SparkSession, docs: str, out: str, threshold: float = 0.8
) -> None:
    """Cluster documents by text similarity."""
    spotsigs.cluster_similar_documents(
        spark.read.parquet(docs), threshold
    ).write.parquet(out)


def redact(spark: SparkSession, docs: str, out: str, min_score: float = 0.5) -> None:
    """Replace PII with placeholders."""
    pii.redact_pii(spark.read.parquet(docs), min_score=min_score).write.parquet(out)


def count_tokens(
    spark: SparkSession, docs: str, tokenizer: str, out: str, limit: int = 512
) -> None:
    """Count the bytes and tokens of each document and flag those over the limit."""
    token_counts.count_tokens(spark.read.parquet(docs), tokenizer, limit=limit).drop(
        "text"
    ).write.parquet(out)


def pack(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    end_id: int,
    out: str,
    capacity: int = 2048,
) -> None:
    """Pack the documents into training sequences, one per row."""
    packed_df = packing.pack_documents(
        spark.read.parquet(docs), tokenizer, capacity, end_id
    )
    packing.assemble_sequences(packed_df).write.parquet(out)


def write_tokens(
    spark: SparkSession, docs: str, tokenizer: str, end_id: int, out: str
) -> None:
    """Write the token ids of the documents to Huffman-coded files."""
    token_files.write_token_files(spark.read.parquet(docs), out, tokenizer, end_id)


def format_chats(spark: SparkSession, turns: str, out: str) -> None:
    """Render conversations with turn spans and a loss mask."""
    chat.format_conversations(spark.read.parquet(turns)).write.parquet(out)


def index_vectors(spark: SparkSession, vectors: str, out: str) -> None:
    """Build and save a nearest-neighbour index for a table of embeddings."""
    neighbours.build_index(spark.read.parquet(vectors)).save(out)


def search(
    spark: SparkSession,
    index: str,
    queries: str,
    out: str,
    k: int = 5,
    relaxation: float = 3.0,
) -> None:
    """Find the nearest neighbours in a saved index; a relaxation of 1 gives exact search."""
    vector_index = neighbours.VectorIndex.load(spark, index)
    neighbours.search(
        vector_index, spark.read.parquet(queries), k, relaxation
    ).write.parquet(out)


COMMANDS = (
    learn_toxicity,
    drop_toxic,
    drop_duplicates,
    group_similar,
    redact,
    count_tokens,
    pack,
    write_tokens,
    format_chats,
    index_vectors,
    search,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    try:
        command(build_session(), **options)
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardflow.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command, eval_str=True).parameters.values()
        for parameter in parameters:
            optional_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else optional_kwargs
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=parameter.annotation,
                **kwargs,
            )
    return parser
