from __future__ import annotations

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import read_parquet_rows, with_conflicting_columns
from wardflow.llm import queries
from wardflow.llm.neighbours import VectorIndex, build_index, measure_recall, search


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def brute_force_neighbours(rows, query_stride, k=5):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    norms = np.linalg.norm(vectors, axis=1)
    for query_idx in np.flatnonzero(ids % query_stride == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx][:k]
        yield from (
            (int(ids[query_idx]), rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        )


def compute_recall(result_df, ground_truth) -> float:
    expected_pairs = {(row[0], row[2]) for row in ground_truth}
    return len(
        expected_pairs & {(row.query_id, row.vec_id) for row in result_df.collect()}
    ) / len(expected_pairs)


@pytest.mark.parametrize("dimensions", [3, 32])
def test_relaxation_of_one_is_exact_even_with_duplicate_vectors(spark, dimensions):
    vectors = np.random.default_rng(dimensions).normal(size=(3000, dimensions))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = build_index(table(spark, rows), shard_rows=1000)
    queries_df = table(spark, rows[::20])
    assert_same_rows(
        search(index, queries_df, relaxation=1, block_rows=64),
        brute_force_neighbours(rows, 20),
    )


def test_higher_relaxation_reduces_recall(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(4000, 6)).tolist()))
    index = build_index(table(spark, rows))
    queries_df = table(spark, rows[::20])
    ground_truth = list(brute_force_neighbours(rows, 20))
    assert (
        compute_recall(search(index, queries_df, relaxation=100), ground_truth)
        < 0.9
        <= compute_recall(search(index, queries_df), ground_truth)
        < 1
    )


def test_measured_recall_of_saved_index_matches_brute_force(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(3000, 6)).tolist()))
    build_index(table(spark, rows), shard_rows=1000).save(f"{tmp_path}/index")
    index = VectorIndex.load(spark, f"{tmp_path}/index")
    queries_df = table(spark, rows[::20])
    expected = compute_recall(
        search(index, queries_df, relaxation=100), brute_force_neighbours(rows, 20)
    )
    assert 0.5 < measure_recall(index, queries_df, relaxation=100) == expected < 1


def test_empty_index_can_be_saved_and_has_full_recall(spark, tmp_path):
    build_index(table(spark, [])).save(f"{tmp_path}/index")
    assert (
        measure_recall(
            VectorIndex.load(spark, f"{tmp_path}/index"), table(spark, [(1, [1.0])])
        )
        == 1
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [1e300, 0.0]),
        (10, [1e300, 0.0]),
        (11, [3e-300, 4e-300]),
    ]
    vectors_df = table(spark, [*rows, (12, [1.0, 2.0, 3.0])])
    assert_same_rows(
        search(build_index(vectors_df), vectors_df),
        [(10, 1, 11, 0.6), (11, 1, 10, 0.6)],
    )


def test_empty_index_or_queries_return_no_results(spark):
    non_empty_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    assert (
        search(build_index(empty_df), non_empty_df).isEmpty()
        and search(build_index(non_empty_df), empty_df).isEmpty()
    )


def test_job_recall_is_at_least_90_percent(spark, medium_dir):
    ground_truth = brute_force_neighbours(
        read_parquet_rows(medium_dir, "embeddings", "vec_id", "embedding"), 50
    )
    assert (
        compute_recall(queries.nearest_neighbours(spark, medium_dir), ground_truth)
        >= 0.9
    )
