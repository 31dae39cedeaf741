"""Predefined ``(spark, data_dir)`` jobs that each apply one operator to a full table and return a compact summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    sha2,
    size,
    transform,
)

from wardflow.llm import (
    bpe,
    neighbours,
    packing,
    pii,
    simhash,
    spotsigs,
    token_counts,
    token_files,
    toxicity,
)
from wardflow.llm.token_ids import PACKED_ID_DTYPE
from wardflow.llm.toxicity_training import train_toxicity_model
from wardflow.llm.vocabulary import BYTE_BPE_FILE, WORD_BPE_FILE, get_tokenizer_path
from wardflow.session import resolve_output_dir

SEQUENCE_TOKENS = 2048
BASIC_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def huffman_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to token files, read them back and return each document's offset, token count and checksum."""
    token_dir = resolve_output_dir(spark, output_dir)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        token_dir,
        get_tokenizer_path(WORD_BPE_FILE),
        end_id=2,
    )
    return token_files.read_token_files(spark, token_dir).selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {PACKED_ID_DTYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, get_tokenizer_path(BYTE_BPE_FILE)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each chunk.

    Each chunk's token ids are replaced with a checksum to avoid shuffling them.
    """
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.chunk_documents(
        docs, get_tokenizer_path(BYTE_BPE_FILE), SEQUENCE_TOKENS, end_id=0
    )
    chunk_checksums = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(
        chunk_checksums, SEQUENCE_TOKENS, packing.compute_num_pools(docs)
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its connected component.

    Two documents share an edge if their fingerprints are within Hamming distance 3.
    """
    components = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count, token count and whether it exceeds 512 tokens."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(BYTE_BPE_FILE),
        limit=512,
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a span hash for the four basic PII types, plus a list of all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASIC_PII_KINDS
        ],
        sha2(format_spans(filter_spans(*BASIC_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def spotsigs_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a SpotSigs similarity of at least 0.8 and label each with the minimum id in its cluster."""
    return spotsigs.cluster_similar_documents(
        read_table(spark, data_dir, "documents"), threshold=0.8
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the 20% holdout set excluded from training."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "toxicity.score",
        expr("int(toxicity.score >= 0.5) AS predicted"),
        size("toxicity.passages").alias("n_passages"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
