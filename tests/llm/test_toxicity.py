"""Test toxicity training and scoring. The "insults" are nonsense words made up for these tests."""

from __future__ import annotations

import json
import zlib
from dataclasses import asdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    read_parquet_rows,
)
from tests.tables import create_df
from wardflow.llm import queries
from wardflow.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    find_maximal_segments,
    score_toxicity,
)
from wardflow.llm.toxicity_training import train_toxicity_model

INSULTS = ["blorp", "snarg", "grumf", "zwonk"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def example(rng: Random, toxic: bool) -> str:
    words = generate_words(rng, 80) + rng.choices(INSULTS, k=3 * toxic)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus in which a third of the documents are duplicates of one toxic gardening text."""
    rng = Random(2)
    examples = [(example(rng, i % 10 == 0), int(i % 10 == 0)) for i in range(600)]
    examples += [(f"gardening tips {example(rng, True)}", 1)] * 300
    docs_df = create_documents_df(
        spark,
        [*enumerate(text for text, _ in examples), (-1, None), (None, "nameless")],
    )
    labels = [
        *enumerate(toxic for _, toxic in examples),
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 0),
        (5000, 1),
    ]
    return train_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))


def reference_segments(scores: list[int], start: int, stop: int) -> list[tuple]:
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    total, _, best_start, best_end = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *reference_segments(scores, start, best_start),
        (best_start, best_end, total),
        *reference_segments(scores, best_end, stop),
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(scores=st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_recursive_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(
        scores, 0, len(scores)
    )


def test_duplicate_documents_do_not_make_benign_words_toxic(model):
    assert set(INSULTS) <= model.log_odds.keys() and "gardening" not in model.log_odds
    assert model.other_log_odds < 0
    assert ToxicityModel(**json.loads(json.dumps(asdict(model)))) == model


def test_classifies_unseen_documents(spark, model):
    rng = Random(3)
    filtered_df = drop_toxic(
        create_documents_df(spark, [(i, example(rng, i % 2 == 1)) for i in range(200)]),
        model,
    )
    assert_same_rows(filtered_df.select("doc_id"), [(i,) for i in range(0, 200, 2)])


def test_finds_all_toxic_passages_in_long_document(spark, model):
    filler = "\N{HOSPITAL} calm words. " * 5000
    text = f"{filler}Blorp, you SNARG zwonk! {filler}grumf blorp grumf {filler}"
    toxicity = (
        score_toxicity(create_documents_df(spark, [(1, text)]), model).first().toxicity
    )
    assert [text[passage.start : passage.end] for passage in toxicity.passages] == [
        "Blorp, you SNARG zwonk",
        "grumf blorp grumf",
    ]
    assert toxicity.score >= 0.5


def test_passage_p_value_increases_with_document_length(spark, model):
    docs_df = create_documents_df(
        spark,
        enumerate(["blorp snarg", "blorp snarg" + " calm" * 1000, "blorp " * 100_000]),
    )
    short, long, all_toxic = (
        row.toxicity
        for row in score_toxicity(docs_df, model).orderBy("doc_id").collect()
    )
    assert (
        all_toxic.passages[0].p_value
        < short.passages[0].p_value
        < long.passages[0].p_value
    )
    assert long.score < short.score < all_toxic.score <= 1


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_keeps_benign_rows_with_or_without_training_labels(spark, model, rows):
    docs_df = create_documents_df(spark, rows)
    for classifier in (
        model,
        train_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, [])),
    ):
        assert_same_rows(drop_toxic(docs_df, classifier), docs_df)
        assert all(
            0 < row.toxicity.score < 0.5
            for row in score_toxicity(docs_df, classifier).collect()
        )


@pytest.mark.parametrize("toxic", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, toxic):
    docs_df = create_documents_df(spark, [(i, "") for i in range(9)])
    model = train_toxicity_model(
        docs_df,
        create_df(spark, LABELS_SCHEMA, [(i, toxic) for i in range(9)]),
        max_labelled=5,
    )
    assert drop_toxic(docs_df, model).count() == (0 if toxic else 9)


def test_toxicity_job_is_accurate_on_holdout_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = dict(read_parquet_rows(medium_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    holdout_predictions = {
        row.doc_id: row.predicted
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    }
    error_count = sum(
        labels[doc_id] != predicted for doc_id, predicted in holdout_predictions.items()
    )
    assert error_count <= 0.5 * sum(labels[doc_id] for doc_id in holdout_predictions)

    flipped_labels = [
        (doc_id, 1 - toxic if doc_id in holdout_predictions else toxic)
        for doc_id, toxic in labels.items()
    ]
    create_df(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.read.parquet(f"{medium_dir}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scored_rows)
