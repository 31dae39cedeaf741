"""Tests for the end-to-end corpus pipeline. All texts, "insults" and email addresses are synthetic."""

from __future__ import annotations

import zlib
from random import Random

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.samples import with_conflicting_columns
from tests.llm.test_packing import expected_pieces, validate_and_count_sequences
from tests.llm.test_toxicity import LABELS_SCHEMA, example
from tests.tables import create_df
from wardflow.llm.packing import assemble_sequences
from wardflow.session import materialize_as_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def create_corpus_df(spark, rows):
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, "web", None if text is None else len(text))
            for doc_id, text in rows
        ],
    )


@pytest.fixture(scope="module")
def texts():
    rng = Random(4)
    return [example(rng, doc_id % 10 == 0) for doc_id in range(300)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, texts):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    extra_rows = [
        (300, texts[1]),
        (301, texts[2].upper()),
        (302, "Write to nobody@example.org"),
        (303, None),
        (304, ""),
    ]
    create_corpus_df(spark, [*enumerate(texts), *extra_rows]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 10 == 0)) for n in range(250)]
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_packs_only_non_toxic_deduplicated_and_redacted_documents(
    spark, data_dir, texts
):
    expected_docs = [
        *[row for row in enumerate(texts) if row[0] % 10],
        (302, "Write to [EMAIL]"),
        (303, None),
    ]
    packed_df = corpus_pipeline.run(spark, data_dir)
    expected_rows = [
        (*metadata, zlib.crc32(ids), ids)
        for *metadata, ids in expected_pieces(expected_docs, 2048)
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected_rows)
    assert (
        assemble_sequences(packed_df).count()
        == validate_and_count_sequences(packed_df, 2048)
        < len(expected_docs) / 8
    )


@pytest.mark.parametrize(
    ("rows", "counts"),
    [
        (
            [
                (1, None),
                (1, None),
                (None, "long " * 2500),
                (2, "blorp snarg zwonk"),
                (3, "a@b.c"),
            ],
            [4, 3, 3, 4],
        ),
        ([], [0] * 4),
    ],
    ids=["odd", "empty"],
)
def test_stages_before_packing_preserve_input_schema(spark, data_dir, rows, counts):
    stage_dfs = [with_conflicting_columns(create_corpus_df(spark, rows))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_as_table(stage(spark, stage_dfs[-1], data_dir)))
    assert [df.count() for df in stage_dfs[1:]] == counts
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert stage_dfs[-2].filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
