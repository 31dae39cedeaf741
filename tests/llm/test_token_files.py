from __future__ import annotations

import zlib
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    read_parquet_rows,
)
from wardflow.llm import queries
from wardflow.llm.batches import sizes_to_offsets
from wardflow.llm.huffman import BitStreams, HuffmanCode, compute_code_lengths
from wardflow.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from wardflow.llm.vocabulary import WORD_BPE_FILE, get_tokenizer_path


def expected_documents(rows, end=(2,)):
    """Return (doc_id, start offset, packed token IDs) for each document, in file order."""
    packed = [
        (
            doc_id,
            np.array(
                [*reference_token_ids(WORD_BPE_FILE, text), *end], "<u4"
            ).tobytes(),
        )
        for doc_id, text in rows
    ]
    packed.sort(key=lambda row: (row[0] is None, row[0], zlib.crc32(row[1])))
    offsets = accumulate((len(ids) // 4 for _, ids in packed), initial=0)
    return [(doc_id, start, ids) for (doc_id, ids), start in zip(packed, offsets)]


def build_huffman_code(ids, max_bits, block_tokens):
    unique_ids, counts = np.unique(ids, return_counts=True)
    return HuffmanCode.from_lengths(
        unique_ids, compute_code_lengths(counts, max_bits), block_tokens
    )


@settings(deadline=None, database=None)
@given(
    counts=st.lists(st.integers(1, 2**40), min_size=2, max_size=8),
    max_bits=st.integers(3, 7),
)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits).astype(int)
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    costs = [
        np.dot(sorted(counts, reverse=True), candidate)
        for candidate in candidates
        if sum(0.5**bits for bits in candidate) <= 1
    ]
    assert (
        lengths.max() <= max_bits,
        (0.5**lengths).sum(),
        np.dot(counts, lengths),
    ) == (True, 1, min(costs))


def test_rejects_max_bits_too_small_for_vocabulary():
    with pytest.raises(ValueError, match="max_bits"):
        compute_code_lengths(np.ones(5), 2)


def test_code_words_are_canonical():
    code = HuffmanCode.from_lengths([9, 7, 3, 5], [1, 3, 3, 2], block_tokens=2)
    streams = code.encode(np.array([9, 5, 3, 7]), np.array([0, 4]))
    assert (streams.data[:2].tolist(), streams.checkpoints.tolist()) == (
        [0b0_10_110_11, 0b1_0000000],
        [0, 3],
    )


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.lists(st.integers(0, 24), max_size=70), min_size=1),
    block_tokens=st.integers(1, 9),
)
def test_ids_round_trip_with_max_length_codes(texts, block_tokens):
    code = HuffmanCode.from_lengths(range(25), [*range(1, 25), 24], block_tokens)
    ids = np.array(sum(texts, []), np.uint32)
    sizes = np.array(list(map(len, texts)))
    assert (
        code.decode(code.encode(ids, sizes_to_offsets(sizes)), sizes).tolist()
        == ids.tolist()
    )


def test_block_decodes_independently_from_checkpoint():
    ids = np.random.default_rng(1).zipf(1.5, 1000) % 500
    code = build_huffman_code(ids, 9, 100)
    streams = code.encode(ids, np.array([0, 1000]))
    first_byte, first_bit = divmod(streams.checkpoints[7], 8)
    block_stream = BitStreams(
        streams.data[first_byte:],
        np.array([0]),
        np.array([first_bit]),
        np.array([0, 1]),
    )
    assert code.decode(block_stream, np.array([100])).tolist() == ids[700:800].tolist()


@pytest.mark.parametrize(
    ("rows", "end_id"),
    [(EDGE_CASE_ROWS, 2), ([(1, None)], 2), ([(1, "")], None), ([], 2)],
    ids=["odd", "one", "none", "empty"],
)
def test_shards_contain_all_documents_in_order(spark, tmp_path, rows, end_id):
    write_token_files(
        create_documents_df(spark, rows),
        str(tmp_path),
        get_tokenizer_path(WORD_BPE_FILE),
        end_id,
        shard_tokens=10_000,
    )
    expected = expected_documents(rows, [end_id] if end_id else [])
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)
    shards = [pq.read_table(path) for path in sorted(tmp_path.glob("shards/*.parquet"))]
    assert [start for shard in shards for start in shard["start"].to_pylist()] == [
        start for _, start, _ in expected
    ]


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, [(7, "same")] * 2000),
        str(tmp_path),
        get_tokenizer_path(WORD_BPE_FILE),
        shard_tokens=250,
    )
    assert (
        max(len(pq.read_table(path)) for path in tmp_path.glob("shards/*.parquet"))
        < 500
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path), "start >= 1998").select("start"),
        [(1998,), (1999,)],
    )


def test_reads_arbitrary_token_ranges(spark, tmp_path):
    rows = [
        (1, " ".join(map(str, range(30)))),
        (2, None),
        (3, "one two three four five six seven eight nine"),
    ]
    write_token_files(
        create_documents_df(spark, rows),
        str(tmp_path),
        get_tokenizer_path(WORD_BPE_FILE),
        block_tokens=8,
    )
    for start, stop in [
        (-5, 1000),
        (8, 16),
        (7, 17),
        (21, 22),
        (45, 59),
        (50, 53),
        (20, 20),
        (30, 10),
        (59, 70),
    ]:
        doc_slices = [
            (
                doc_id,
                max(start, offset),
                ids[4 * max(start - offset, 0) : 4 * max(stop - offset, 0)],
            )
            for doc_id, offset, ids in expected_documents(rows, end=())
        ]
        assert_same_rows(
            read_token_range(spark, str(tmp_path), start, stop),
            [doc_slice for doc_slice in doc_slices if doc_slice[2]],
        )


def test_detects_corrupted_bitstream(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, [(1, "one two three four")]),
        f"{tmp_path}/good",
        get_tokenizer_path(WORD_BPE_FILE),
    )
    # Simulate corruption by overwriting the encoded bits.
    corrupted_df = spark.read.parquet(f"{tmp_path}/good/shards").withColumn(
        "bits", lit(b"\x00")
    )
    corrupted_df.write.parquet(f"{tmp_path}/bad/shards")
    (tmp_path / "bad/code.json").write_text((tmp_path / "good/code.json").read_text())
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, f"{tmp_path}/bad").collect()


def test_token_files_job_matches_reference_on_sample_corpus(spark, small_dir):
    expected = expected_documents(
        read_parquet_rows(small_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.huffman_token_files(spark, small_dir),
        [
            (doc_id, start, len(ids) // 4, zlib.crc32(ids))
            for doc_id, start, ids in expected
        ],
    )
