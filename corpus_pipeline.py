"""Pipeline from raw documents to packed training sequences: filter toxicity, deduplicate, redact PII, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from wardflow.llm import packing, pii, queries, simhash, toxicity
from wardflow.llm.vocabulary import BYTE_BPE_FILE, get_tokenizer_path
from wardflow.session import materialize_as_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=3, max_distance=3)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    return pii.redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum, and its sequence id and offset.

    ``packing.assemble_sequences`` aggregates these into one row per training sequence.
    """
    pieces_df = packing.pack_documents(
        docs, get_tokenizer_path(BYTE_BPE_FILE), queries.SEQUENCE_TOKENS, end_id=0
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
