"""Test the word cache, BPE codec and counting transducer against the ``tokenizers`` library."""

from __future__ import annotations

import json
import sys
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    read_parquet_rows,
    tokenizer,
    edge_case_text_strategy,
)
from wardflow.llm import bpe, queries
from wardflow.llm.token_counts import count_tokens_batch, count_tokens
from wardflow.llm.token_ids import library_encoder
from wardflow.llm.transducer import CountingTransducer
from wardflow.llm.vocabulary import (
    BYTE_BPE_FILE,
    WORD_BPE_FILE,
    ByteVocabulary,
    read_tokenizer_json,
    get_tokenizer_path,
)
from wardflow.llm.word_cache import TOKEN_IDS_TYPE, WordCache

text_batch_strategy = st.lists(edge_case_text_strategy, min_size=1, max_size=8)
thorough_settings = settings(max_examples=300, deadline=None, database=None)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.parse(read_tokenizer_json(get_tokenizer_path(BYTE_BPE_FILE)))


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.BpeCodec(vocabulary)


@pytest.fixture(scope="module")
def transducer(vocabulary):
    return CountingTransducer(vocabulary)


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, WORD_BPE_FILE])
@thorough_settings
@given(texts=text_batch_strategy)
def test_word_cache_preserves_token_ids(name, texts):
    encode = library_encoder(read_tokenizer_json(get_tokenizer_path(name)))
    assert encode(pa.array(["skipped", *texts])[1:]).to_pylist() == [
        reference_token_ids(name, text) for text in texts
    ]


def test_encodes_full_text_when_tokenizer_may_merge_across_words():
    config = json.loads(read_tokenizer_json(get_tokenizer_path(BYTE_BPE_FILE)))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoded = library_encoder(json.dumps(config))(pa.array(["one, two."]))
    assert encoded.to_pylist() == [reference_token_ids(BYTE_BPE_FILE, " one, two.")]


def test_cache_eviction_preserves_token_ids():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words)
        return pa.array([list(word.encode()) for word in words], TOKEN_IDS_TYPE)

    cache = WordCache(encode_words, max_bytes=100)
    text = " ".join(map(str, range(30)))
    for _ in range(2):
        assert cache.encode(pa.array([text, "", text])).to_pylist() == [
            list(text.encode()),
            [],
            list(text.encode()),
        ]
    assert (cache_misses.count(" 1"), cache_misses.count(" 29")) == (1, 2)


@thorough_settings
@given(texts=text_batch_strategy)
def test_encode_matches_reference(codec, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(BYTE_BPE_FILE, text) for text in texts
    ]


@thorough_settings
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_decode_matches_reference_for_arbitrary_ids(codec, ids):
    assert codec.decode(pa.array([ids], TOKEN_IDS_TYPE)).to_pylist() == [
        tokenizer(BYTE_BPE_FILE).decode(ids, skip_special_tokens=False)
    ]


@thorough_settings
@given(texts=text_batch_strategy, chunk_symbols=st.sampled_from([1, 2, 3, 7, 128]))
def test_token_counts_are_independent_of_chunk_boundaries(
    transducer, texts, chunk_symbols
):
    counts = count_tokens_batch(transducer, pa.array(texts), chunk_symbols)
    assert counts.tolist() == [
        len(reference_token_ids(BYTE_BPE_FILE, text)) for text in texts
    ]


def test_unicode_character_classification_matches_reference(codec, transducer):
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0, sys.maxunicode, 97)
        if not 0xD800 <= code_point < 0xE000
    )
    expected = reference_token_ids(BYTE_BPE_FILE, text)
    assert codec.encode(pa.array([text])).to_pylist() == [expected]
    assert count_tokens_batch(transducer, pa.array([text])).tolist() == [len(expected)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary.parse(read_tokenizer_json(get_tokenizer_path(WORD_BPE_FILE)))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_row_is_encoded_decoded_and_counted(spark, rows):
    docs_df = create_documents_df(spark, rows)
    path = get_tokenizer_path(BYTE_BPE_FILE)
    ids_by_text = {text: reference_token_ids(BYTE_BPE_FILE, text) for _, text in rows}
    for round_trip_df in (
        bpe.decode(bpe.encode(docs_df, path), path),
        bpe.round_trip(docs_df, path),
    ):
        expected = [
            (doc_id, ids_by_text[text], text or "", "extra") for doc_id, text in rows
        ]
        assert_same_rows(
            round_trip_df.select("doc_id", "ids", "decoded", "start"), expected
        )
    assert_same_rows(
        count_tokens(docs_df, path, limit=1).select(
            "doc_id", "n_bytes", "n_tokens", "over_limit"
        ),
        [
            (
                doc_id,
                len((text or "").encode()),
                len(ids_by_text[text]),
                len(ids_by_text[text]) > 1,
            )
            for doc_id, text in rows
        ],
    )


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 64, 2**40],)], "ids array<long>"
    )
    assert_same_rows(
        bpe.decode(ids_df, get_tokenizer_path(BYTE_BPE_FILE)).select("decoded"),
        [("",), ("a",)],
    )


def test_transition_count_stays_bounded_on_long_runs(vocabulary):
    transducer = CountingTransducer(vocabulary)
    count_tokens_batch(transducer, pa.array(EDGE_CASE_TEXTS[-3:]))
    assert len(transducer) < 1000


def test_tokenization_jobs_match_reference_on_sample_corpus(spark, small_dir):
    rows = [
        (*row, reference_token_ids(BYTE_BPE_FILE, row[1]))
        for row in read_parquet_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        queries.bpe_round_trip(spark, small_dir),
        [
            (
                doc_id,
                len(ids),
                sha256(",".join(map(str, ids)).encode()).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
            for doc_id, text, ids in rows
        ],
    )
    assert_same_rows(
        queries.document_token_counts(spark, small_dir),
        [
            (doc_id, len(text.encode()), len(ids), len(ids) > 512)
            for doc_id, text, ids in rows
        ],
    )
