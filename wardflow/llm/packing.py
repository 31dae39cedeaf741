"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from wardflow.llm.batches import map_batches
from wardflow.llm.token_ids import PACKED_ID_DTYPE, encode_packed_ids

DOCUMENTS_PER_POOL = 20_000
MAX_POOL_PIECES = 100_000
MAX_POOL_BYTES = 128 << 20

_SEQUENCE_BITS = 36
_UNAVAILABLE = np.iinfo(np.int32).max


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Chunk ``docs`` (``doc_id``, ``text``) and pack the chunks into sequences of at most ``capacity`` tokens.

    Returns the columns of :func:`chunk_documents` and :func:`pack_pieces`.
    """
    return pack_pieces(
        chunk_documents(docs, tokenizer_file, capacity, end_id),
        capacity,
        compute_num_pools(docs),
    )


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, 0-based ``piece``, ``start`` offset, ``length`` and packed ``ids``.

    Every row of ``docs`` is tokenized and terminated with ``end_id``, so empty or null text yields one token.
    Only documents longer than ``capacity`` are split. The first chunk holds the remainder and the rest are full.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    id_bytes = PACKED_ID_DTYPE.itemsize

    def split_into_chunks(ids: Column) -> Column:
        num_tokens = (F.length(ids) / id_bytes).cast("int")
        last_index = floor((num_tokens - 1) / capacity).cast("int")

        def build_chunk(index: Column) -> Column:
            stop = num_tokens - (last_index - index) * capacity
            start = greatest(stop - capacity, lit(0))
            return struct(
                index.alias("piece"),
                start.cast("long").alias("start"),
                (stop - start).cast("long").alias("length"),
                substring(ids, start * id_bytes + 1, (stop - start) * id_bytes).alias(
                    "ids"
                ),
            )

        return transform(sequence(lit(0), last_index), build_chunk)

    tokenized_df = docs.select(
        "doc_id", encode_packed_ids("text", tokenizer_file, end_id).alias("ids")
    )
    return tokenized_df.select("doc_id", inline(split_into_chunks(col("ids"))))


def compute_num_pools(docs: DataFrame) -> int:
    """Return the number of pools needed for about ``DOCUMENTS_PER_POOL`` documents per pool."""
    return max(1, math.ceil(docs.count() / DOCUMENTS_PER_POOL))


def pack_pieces(chunks: DataFrame, capacity: int, pools: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset`` within that sequence.

    Chunks are hash-partitioned into ``pools`` that are packed independently. Each pool is a random sample of the
    lengths regardless of input order, and packing is deterministic across task retries. A pool that exceeds
    ``MAX_POOL_PIECES`` or ``MAX_POOL_BYTES`` is packed in several batches. The job fails if any ``length`` is not
    between 1 and ``capacity``.
    """
    chunks = chunks.drop("sequence_id", "offset")
    row_hash = xxhash64(*[f"`{name}`" for name in chunks.columns])
    schema = StructType(
        [
            *chunks.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for table in _rebatch(batches):
            local_ids, offsets = pack_lengths(table["length"].to_numpy(), capacity)
            base_id = (
                table["sequence_id"][0].as_py() << _SEQUENCE_BITS
            ) + num_sequences
            num_sequences += int(local_ids.max()) + 1
            packed = table.drop_columns("sequence_id").append_column(
                "sequence_id", [base_id + local_ids]
            )
            yield from packed.append_column("offset", [offsets]).to_batches()
            # Release this table so it does not stay in memory while the next one is buffered.
            del table, packed

    # Until a chunk is packed, sequence_id temporarily holds its pool id.
    df = chunks.withColumn("sequence_id", pmod(row_hash, lit(pools)).cast("int"))
    return map_batches(
        df.repartitionById(pools, col("sequence_id")).sortWithinPartitions(row_hash),
        pack_pool,
        schema,
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, packed ``ids``, and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        chunks["ids"], lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return packed_df.groupBy("sequence_id").agg(
        ids.alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 0-based bin index and the offset within that bin for each item in ``lengths``.

    The sum-of-squares algorithm keeps partially filled bins open for future items. A second pass repacks the items
    in those bins, longest first, with ``stock_up=False``. Its result is used only if it needs fewer bins.
    """
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"every length must lie between 1 and {capacity}")
    bins = assign_bins(lengths, capacity)
    repack_idx = np.flatnonzero(np.bincount(bins, lengths)[bins] < capacity)
    repack_idx = repack_idx[np.argsort(-lengths[repack_idx], kind="stable")]
    repacked_bins = assign_bins(lengths[repack_idx], capacity, stock_up=False)
    if len(np.unique(repacked_bins)) < len(np.unique(bins[repack_idx])):
        bins[repack_idx] = len(lengths) + repacked_bins

    _, bins = np.unique(bins, return_inverse=True)
    order = np.argsort(bins, kind="stable")
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = (
        prefix_sums - prefix_sums[np.searchsorted(bins[order], bins[order])]
    )
    return bins, offsets


def assign_bins(
    lengths: np.ndarray, capacity: int, stock_up: bool = True
) -> np.ndarray:
    """Greedily assign each item to the bin that minimizes the sum of squared open-bin counts over all gap sizes.

    Ties are broken by tightest fit. If ``stock_up`` is False, a new bin is opened only when no open bin has room.
    """
    gap_counts = np.zeros(capacity + 1, np.int32)
    bins_by_gap: list[list[int]] = [[] for _ in gap_counts]
    bins, num_bins = [], 0
    for length in lengths.tolist():
        # Both arrays are indexed by the remaining gap. Decrementing a count n lowers the sum by 2n - 1, and
        # incrementing it raises the sum by 2n + 1. Full bins (first entry) and unopened bins (last) are not counted.
        source_counts = gap_counts[length:]
        cost_delta = 2 * (gap_counts[: len(source_counts)] - source_counts + 1)
        cost_delta[0] -= 1
        cost_delta[-1] = cost_delta[-1] - 1 if stock_up else _UNAVAILABLE - 1
        np.putmask(cost_delta[:-1], source_counts[:-1] == 0, _UNAVAILABLE)
        remaining = int(cost_delta.argmin())

        if remaining + length == capacity:
            bin_id, num_bins = num_bins, num_bins + 1
        else:
            bin_id = bins_by_gap[remaining + length].pop()
            gap_counts[remaining + length] -= 1
        if remaining:
            bins_by_gap[remaining].append(bin_id)
            gap_counts[remaining] += 1
        bins.append(bin_id)
    return np.array(bins, np.int64)


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if (
            sum(map(len, buffer)) >= MAX_POOL_PIECES
            or sum(b.nbytes for b in buffer) >= MAX_POOL_BYTES
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
