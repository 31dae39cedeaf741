"""Token files: a corpus stored as Huffman-encoded token ids, sorted by document id.

A token file directory contains:

``shards/``
    Uncompressed Parquet files, ordered by file name. Each row is one document:
    ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens``, ``checksum`` (CRC-32 of the
    packed ids), ``bits`` (the encoded ids) and ``checkpoints`` (the bit offset of each token block).
    Blocks can be decoded independently.
``code.json``
    The block size and each id's code length, which determine the canonical Huffman code. It is written last,
    so it also serves as the commit marker.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    floor,
    format_string,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    raise_error,
    substr,
    when,
    xxhash64,
)

from wardflow.functions.frames import preceding_rows_frame
from wardflow.llm.arrays import bucket_index
from wardflow.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    get_flat_bytes,
    to_list_array,
    map_batches,
    map_slices,
    get_offsets,
    spans,
)
from wardflow.llm.huffman import BitStreams, HuffmanCode, compute_code_lengths
from wardflow.llm.token_ids import PACKED_ID_DTYPE, encode_packed_ids
from wardflow.session import resolve_output_dir
from wardflow.sources.files import Folder

MAX_SHARDS = 200_000
SHARD_SCHEMA = "doc_id long, start long, n_tokens long, checksum long, checkpoints array<long>, bits binary"

_SORT_COLUMNS = ("doc_id", "checksum", "place")
# Small enough for the encoder's working arrays to fit in the CPU cache.
_ENCODE_BATCH_BYTES = 1 << 18
_DECODE_BATCH_TOKENS = 1 << 20
_SAMPLES_PER_SHARD = 32


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int | None = None,
    max_bits: int = 18,
    block_tokens: int = 256,
    shard_tokens: int = 1 << 24,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them to a new ``folder``.

    A single Huffman code, with codewords of at most ``max_bits`` bits, is built from corpus-wide token counts.
    ``end_id`` is appended to every document, including empty ones. Each input row is a document: rows with
    the same ``doc_id`` are ordered by checksum, and rows with a null ``doc_id`` sort last.
    """
    spark = docs.sparkSession
    tokens = _tokenize_and_materialize(docs, tokenizer_file, end_id)
    ids, counts = _count_token_ids(tokens)
    code = HuffmanCode.from_lengths(
        ids, compute_code_lengths(counts, max_bits), block_tokens
    )

    num_shards = min(MAX_SHARDS, max(1, math.ceil(counts.sum() / shard_tokens)))
    tokens = tokens.withColumn("shard", _assign_shard_id(tokens, num_shards))
    # At most MAX_SHARDS rows, so the unpartitioned window and the broadcast are safe.
    shard_offsets = (
        tokens.groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select("shard", _token_offset(Window.orderBy("shard")).alias("shard_start"))
    )
    shard_window = Window.partitionBy("shard").orderBy(
        *map(asc_nulls_last, _SORT_COLUMNS)
    )
    (
        tokens.select(
            "shard",
            *_SORT_COLUMNS,
            "n_tokens",
            _huffman_encode("ids", code).alias("coded"),
        )
        .repartitionById(num_shards, col("shard"))
        .join(broadcast(shard_offsets), "shard")
        .withColumn("start", col("shard_start") + _token_offset(shard_window))
        .select("doc_id", "start", "n_tokens", "checksum", "coded.*")
        .write.parquet(f"{folder}/shards", compression="none")
    )
    header = {
        "block_tokens": block_tokens,
        "ids": code.ids.tolist(),
        "lengths": code.lengths.tolist(),
    }
    Folder(spark, folder).publish_text("code.json", json.dumps(header))


def read_token_files(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read the documents in ``folder`` as ``doc_id``, ``start`` and ``ids`` (packed little-endian uint32).

    ``where`` filters on ``doc_id``, ``start`` or ``n_tokens`` and is applied before decoding.
    A checksum mismatch in any decoded document fails the job.
    """
    code, shards = _load_code_and_shards(spark, folder)
    checksum_error = raise_error(format_string("the tokens at %d are damaged", "start"))
    verified_ids = when(crc32("ids") == col("checksum"), col("ids")).otherwise(
        checksum_error
    )
    return _decode_shards(shards.filter(where), code).select(
        "doc_id", "start", verified_ids.alias("ids")
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the corpus tokens in ``[start, stop)``, for example to resume training from an offset.

    Returns the columns of :func:`read_token_files` with each document trimmed to the range, or no rows if the
    range contains no tokens. Only blocks that overlap the range are decoded, so checksums cannot be verified.
    """
    code, shards = _load_code_and_shards(spark, folder)
    local_start = greatest(start - col("start"), lit(0))
    local_end = least(stop - col("start"), "n_tokens")
    block_size = code.block_tokens
    overlapping = (
        shards.filter((col("start") < stop) & (local_start < local_end))
        .withColumns({"skipped": floor(local_start / block_size), "end": local_end})
        .withColumn(
            "checkpoints",
            expr(
                f"slice(checkpoints, skipped + 1, ceil(end / {block_size}) - skipped)"
            ),
        )
        .withColumn("n_tokens", col("end") - col("skipped") * block_size)
        .withColumn("start", col("start") + col("skipped") * block_size)
    )
    trimmed_ids = substr(
        "ids", (local_start * PACKED_ID_DTYPE.itemsize + 1).cast("int")
    )
    return _decode_shards(overlapping, code).select(
        "doc_id", (col("start") + local_start).alias("start"), trimmed_ids.alias("ids")
    )


def _load_code_and_shards(
    spark: SparkSession, folder: str
) -> tuple[HuffmanCode, DataFrame]:
    code = HuffmanCode.from_lengths(
        **json.loads(Folder(spark, folder).read_text("code.json"))
    )
    return code, spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")


def _decode_shards(shards: DataFrame, code: HuffmanCode) -> DataFrame:
    """Decode the blocks listed in each row's checkpoints; return ``doc_id``, ``start``, ``checksum`` and ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_offsets = get_offsets(batch["checkpoints"])
            for start, stop in spans(
                block_offsets * code.block_tokens, _DECODE_BATCH_TOKENS
            ):
                rows = batch[start:stop]
                bits = rows["bits"]
                checkpoints = rows["checkpoints"]
                sizes = rows["n_tokens"].to_numpy()
                bit_offsets = checkpoints.flatten().to_numpy()
                ids = code.decode(
                    BitStreams(
                        get_flat_bytes(bits),
                        get_offsets(bits),
                        bit_offsets,
                        get_offsets(checkpoints),
                    ),
                    sizes,
                )
                packed = to_binary_array(
                    ids.astype(PACKED_ID_DTYPE, copy=False), sizes_to_offsets(sizes)
                )
                yield rows.select(["doc_id", "start", "checksum"]).append_column(
                    "ids", packed
                )

    return map_batches(
        shards, decode, "doc_id long, start long, checksum long, ids binary"
    )


def _tokenize_and_materialize(
    docs: DataFrame, tokenizer_file: str, end_id: int | None
) -> DataFrame:
    """Tokenize ``docs`` and write the ids to shared storage, since they must be counted before they can be encoded."""
    tokens = docs.select(
        col("doc_id").cast("long"),
        encode_packed_ids("text", tokenizer_file, end_id).alias("ids"),
    )
    tokens = tokens.withColumns(
        {
            "n_tokens": expr(f"length(ids) div {PACKED_ID_DTYPE.itemsize}"),
            "checksum": crc32("ids"),
            "place": monotonically_increasing_id(),
        }
    )
    staging_dir = resolve_output_dir(docs.sparkSession)
    options = {
        "parquet.compression.codec.zstd.level": 1,
        "parquet.block.size": 32 << 20,
    }
    tokens.write.options(**options).parquet(staging_dir, compression="zstd")
    return docs.sparkSession.read.schema(tokens.schema).parquet(staging_dir)


def _count_token_ids(tokens: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the distinct token ids and their counts. The result is bounded by the vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            ids = get_flat_bytes(batch["ids"]).view(PACKED_ID_DTYPE)
            for start in range(0, len(ids), _DECODE_BATCH_TOKENS):
                counts = np.bincount(
                    ids[start : start + _DECODE_BATCH_TOKENS], minlength=len(totals)
                )
                totals = counts + np.pad(totals, (0, len(counts) - len(totals)))
        used_ids = np.flatnonzero(totals)
        yield pa.record_batch({"id": used_ids, "n": totals[used_ids]})

    partial_counts = map_batches(
        tokens.select("ids"), count_partition, "id long, n long"
    )
    totals = (
        partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow().sort_by("id")
    )
    return totals["id"].to_numpy(), totals["n"].to_numpy()


def _assign_shard_id(tokens: DataFrame, num_shards: int) -> Column:
    """Return a shard id that range-partitions the documents into ``num_shards`` shards of similar row count.

    Spark's built-in range partitioning would encode every document twice, once for sampling. The bounds are
    sampled from the sort columns alone instead, and include the tie-breakers so that a hot key is split too.
    """
    signs = [
        expr(f"CASE WHEN {name} IS NULL THEN 2 WHEN {name} < 0 THEN 0 ELSE 1 END")
        for name in _SORT_COLUMNS
    ]
    hex_values = [
        lpad(coalesce(F.hex(name), lit("")), 16, "0") for name in _SORT_COLUMNS
    ]
    sort_key = concat(
        *[
            part
            for sign, hex_value in zip(signs, hex_values)
            for part in (sign.cast("string"), hex_value)
        ]
    )
    sample_interval = max(1, tokens.count() // (num_shards * _SAMPLES_PER_SHARD))
    sample = tokens.filter(pmod(xxhash64("place"), lit(sample_interval)) == 0).select(
        sort_key.alias("key")
    )
    keys = sample.toArrow()["key"].sort()
    bounds = [
        keys[len(keys) * shard // num_shards].as_py()
        for shard in range(1, num_shards)
        if len(keys)
    ]
    return bucket_index(bounds, sort_key)


def _token_offset(window: WindowSpec) -> Column:
    return coalesce(F.sum("n_tokens").over(preceding_rows_frame(window)), lit(0))


def _huffman_encode(ids_col: str, code: HuffmanCode) -> Column:
    def encode(rows: pa.Array) -> pa.Array:
        streams = code.encode(
            get_flat_bytes(rows).view(PACKED_ID_DTYPE),
            get_offsets(rows) // PACKED_ID_DTYPE.itemsize,
        )
        checkpoints = to_list_array(streams.checkpoints, streams.block_bounds)
        bits = to_binary_array(streams.data, streams.byte_bounds)
        return pa.StructArray.from_arrays([checkpoints, bits], ["checkpoints", "bits"])

    return map_slices(
        col(ids_col),
        encode,
        "checkpoints array<long>, bits binary",
        _ENCODE_BATCH_BYTES,
    )
