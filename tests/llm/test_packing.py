from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    read_parquet_rows,
)
from wardflow.llm import packing, queries
from wardflow.llm.vocabulary import BYTE_BPE_FILE, get_tokenizer_path


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(BYTE_BPE_FILE, text), 0], "<u4")
        stops = sorted(range(len(ids), 0, -capacity))
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, piece, start, stop - start, ids[start:stop].tobytes()


def validate_and_count_sequences(packed_df, capacity) -> int:
    """Assert that each sequence is contiguous and within ``capacity``, and return the number of sequences."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@settings(deadline=None, database=None)
@given(lengths=st.lists(st.integers(1, 9), max_size=60))
def test_assign_bins_minimizes_sum_of_squares_at_each_step(lengths):
    def sum_of_squares(bin_loads: Counter) -> int:
        return sum(
            num_bins**2
            for load, num_bins in Counter(bin_loads.values()).items()
            if load < 9
        )

    bin_loads = Counter()
    for length, assigned_bin in zip(
        lengths, packing.assign_bins(np.array(lengths), 9).tolist()
    ):
        candidate_bins = [
            bin_id
            for bin_id in [*bin_loads, len(bin_loads)]
            if bin_loads[bin_id] + length <= 9
        ]
        costs = {
            bin_id: sum_of_squares(bin_loads + Counter({bin_id: length}))
            for bin_id in candidate_bins
        }
        assert costs[assigned_bin] == min(costs.values())
        bin_loads[assigned_bin] += length


@pytest.mark.parametrize("length", [0, 10, float("nan")])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="between 1 and 9"):
        packing.pack_lengths(np.array([length]), 9)


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (20, " a" * 63), (21, " a" * 64), (22, " a" * 127)], []],
    ids=["odd", "empty"],
)
def test_packs_every_token_into_exactly_one_sequence(spark, rows):
    packed_df = packing.pack_documents(
        create_documents_df(spark, rows), get_tokenizer_path(BYTE_BPE_FILE), capacity=64
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected_pieces(rows, 64))
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in packed_df.collect()
    )


def test_sequence_ids_are_unique_across_pools_and_batches_and_independent_of_partitioning(
    spark,
):
    def pack(num_partitions):
        pieces_df = spark.range(0, 240_000, numPartitions=num_partitions).selectExpr(
            "id", "id % 15 + 1 AS length"
        )
        return packing.pack_pieces(pieces_df, 16, pools=2)

    assert 120_000 <= validate_and_count_sequences(pack(3), 16) < 121_000
    assert pack(3).exceptAll(pack(5)).isEmpty()


def test_job_sequence_count_is_within_one_percent_of_lower_bound(spark, medium_dir):
    pieces = list(
        expected_pieces(
            read_parquet_rows(medium_dir, "documents", "doc_id", "text"), 2048
        )
    )
    packed_df = queries.sequence_packing(spark, medium_dir)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert validate_and_count_sequences(packed_df, 2048) <= 1.01 * math.ceil(
        sum(piece[3] for piece in pieces) / 2048
    )
