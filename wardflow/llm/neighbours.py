"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard (Yianilos, 1993).

Trees are built on unit vectors, whose Euclidean distance gives the same ranking as cosine similarity and satisfies
the triangle inequality. Each tree is stored implicitly in row order: a node's first row is its vantage point,
followed by the nearer half of the remaining rows, then the farther half. The vantage point's ``radius`` is the
distance that separates the two halves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wardflow.llm.batches import prepare_workers

LEAF_ROWS = 64

# Distances are derived from cosines, and the square root amplifies their rounding error to about 1e-8.
_DISTANCE_TOLERANCE = 1e-7
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A vector index held as a plain DataFrame that can be saved and reused, along with its shard count."""

    rows: DataFrame
    shards: int

    def save(self, path: str) -> None:
        """Write the index to a new directory. An index that was not loaded from disk is recomputed on every search."""
        self.rows.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        df = spark.read.parquet(path)
        return cls(df, 1 + (df.agg(F.max("shard")).first()[0] or 0))


def build_index(vectors: DataFrame, shard_rows: int = 16_384) -> VectorIndex:
    """Build an index over the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    Rows are hash-partitioned by id, so shards stay balanced even when the vectors are clustered. A row is dropped
    if its id is null, or if its vector is null, zero or has a null or non-finite component. Rows with the same
    id are deduplicated, keeping the lexicographically smallest vector.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        order, radii = _build_vp_tree(_Points.of(shard).units)
        return (
            shard.take(order)
            .append_column("position", [np.arange(len(order))])
            .append_column("radius", [radii])
        )

    prepare_workers()
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    df = _filter_valid_vectors(vectors).withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")
    )
    schema = "vec_id long, embedding array<double>, dimensions int, shard int, position long, radius double"
    return VectorIndex(
        df.groupBy("dimensions", "shard").applyInArrow(build_shard, schema), num_shards
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = 3.0,
    block_rows: int = 4096,
) -> DataFrame:
    """Return up to ``k`` neighbours per query: ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``.

    A subtree is pruned if the triangle inequality shows that none of its rows is ``relaxation`` times closer than
    the current k-th best. A value of 1 gives exact search; larger values are faster and keep the k-th distance
    within that factor of the true one.

    ``queries`` are validated like the indexed vectors and replicated to every shard in blocks of ``block_rows``.
    A query never matches its own id or a vector of a different dimension. Ties are broken by the smaller ``vec_id``.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        shard = shard.sort_by("position")
        return _BatchTreeSearch(
            _Points.of(shard),
            shard["radius"].to_numpy(),
            _Points.of(block),
            k,
            relaxation,
        ).run()

    prepare_workers()
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    group_keys = ("dimensions", "shard", "block")
    replicated_index = index.rows.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    replicated_queries = (
        _filter_valid_vectors(queries)
        .withColumn("block", pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int"))
        .withColumn("shard", explode(sequence(lit(0), lit(index.shards - 1))))
    )
    candidates = replicated_index.groupBy(*group_keys).cogroup(
        replicated_queries.groupBy(*group_keys)
    )
    candidates = candidates.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = 5, relaxation: float = 3.0
) -> float:
    """Return the recall@k of :func:`search` with the given ``relaxation``, or 1 if there are no true neighbours.

    The loss in recall depends on the data, so measure it on a sample of queries before running a large search.
    """
    exact, approx = (search(index, queries, k, factor) for factor in (1, relaxation))
    joined = exact.join(
        approx.selectExpr("query_id", "vec_id", "true AS is_found"),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(
        expr("coalesce(try_divide(count(is_found), count(*)), 1D)")
    ).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
        )
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


@dataclass(frozen=True)
class _Points:
    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Points:
        vectors = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        # Scaling by a power of two preserves cosines and prevents overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        return cls(table["vec_id"].to_numpy(), vectors, norms, vectors / norms[:, None])


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _split_index(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2


def _build_vp_tree(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that puts the rows in tree order, and the radius at each position."""
    order = np.arange(len(unit_vectors))
    radii = np.zeros(len(unit_vectors))
    stack = [(0, len(unit_vectors))]
    while stack:
        start, stop = stack.pop()
        if stop - start <= LEAF_ROWS:
            continue
        # Pick the row farthest from the parent's vantage point: a point on the boundary spreads the distances out.
        vantage = order[stop - 1]
        others = order[start : stop - 1].copy()
        distances = _cosine_to_distance(unit_vectors[others] @ unit_vectors[vantage])
        distance_order = np.argsort(distances, kind="stable")
        mid = _split_index(start, stop)
        order[start], order[start + 1 : stop] = vantage, others[distance_order]
        radii[start] = distances[distance_order[mid - start - 1]]
        stack += [(start + 1, mid), (mid, stop)]
    return order, radii


class _BatchTreeSearch:
    """Vectorized search of one tree for a block of queries. Each query visits only the subtrees it cannot prune."""

    def __init__(
        self,
        tree: _Points,
        radii: np.ndarray,
        queries: _Points,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._radii = radii
        self._queries = queries
        self._k = k
        self._relaxation = relaxation
        self._scores = np.full((len(queries.ids), k), -np.inf)
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self._home = np.zeros(len(queries.ids), np.int64)

    def run(self) -> pa.Table:
        all_queries = np.arange(len(self._queries.ids))
        self._go_home(all_queries, 0, len(self._tree.ids))
        self._visit(all_queries, 0, len(self._tree.ids))
        q_idx, rank = np.nonzero(np.isfinite(self._scores))
        return pa.table(
            [
                self._queries.ids[q_idx],
                self._ids[q_idx, rank],
                self._scores[q_idx, rank],
            ],
            _RESULT_SCHEMA,
        )

    def _beyond_radius(self, q_idx: np.ndarray, node: int) -> np.ndarray:
        return (
            _cosine_to_distance(self._queries.units[q_idx] @ self._tree.units[node])
            - self._radii[node]
        )

    def _go_home(self, q_idx: np.ndarray, start: int, stop: int) -> None:
        """Search the leaf containing each query first, so that pruning starts from a tight k-th distance."""
        if not len(q_idx):
            return
        if stop - start <= LEAF_ROWS:
            self._home[q_idx] = start
            self._offer(q_idx, start, stop)
            return
        is_inside = self._beyond_radius(q_idx, start) < 0
        mid = _split_index(start, stop)
        self._go_home(q_idx[is_inside], start + 1, mid)
        self._go_home(q_idx[~is_inside], mid, stop)

    def _visit(self, q_idx: np.ndarray, start: int, stop: int) -> None:
        if not len(q_idx):
            return
        if stop - start <= LEAF_ROWS:
            self._offer(q_idx[self._home[q_idx] != start], start, stop)
            return
        self._offer(q_idx, start, start + 1)
        margin = self._beyond_radius(q_idx, start)
        mid = _split_index(start, stop)
        for lower_bound, subtree in (
            (margin, (start + 1, mid)),
            (-margin, (mid, stop)),
        ):
            kth_distance = (
                _cosine_to_distance(self._scores[q_idx, -1]) + _DISTANCE_TOLERANCE
            )
            self._visit(
                q_idx[
                    (lower_bound - _DISTANCE_TOLERANCE) * self._relaxation
                    <= kth_distance
                ],
                *subtree,
            )

    def _offer(self, q_idx: np.ndarray, start: int, stop: int) -> None:
        """Update the top ``k`` results of the queries at ``q_idx`` with the tree rows in ``start:stop``."""
        tree, queries = self._tree, self._queries
        approx_scores = queries.units[q_idx] @ tree.units[start:stop].T
        is_not_self = queries.ids[q_idx, None] != tree.ids[start:stop]
        local_idx, rows = np.nonzero(
            is_not_self
            & (approx_scores >= self._scores[q_idx, -1:] - _DISTANCE_TOLERANCE)
        )
        if not len(local_idx):
            return
        # Rescore each pair: matmul rounding varies by position, so identical vectors would otherwise not tie.
        q_idx, rows = q_idx[local_idx], start + rows
        scores = (queries.vectors[q_idx] * tree.vectors[rows]).sum(axis=1) / (
            queries.norms[q_idx] * tree.norms[rows]
        )

        updated_idx = np.unique(q_idx)
        q_idx = np.concatenate([q_idx, np.repeat(updated_idx, self._k)])
        scores = np.concatenate([scores, self._scores[updated_idx].ravel()])
        ids = np.concatenate([tree.ids[rows], self._ids[updated_idx].ravel()])
        order = np.lexsort((ids, -scores, q_idx))
        top_k = order[
            np.searchsorted(q_idx[order], updated_idx)[:, None] + np.arange(self._k)
        ]
        self._scores[updated_idx], self._ids[updated_idx] = scores[top_k], ids[top_k]
