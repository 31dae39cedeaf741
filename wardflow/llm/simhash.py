"""Near-duplicate detection with SimHash fingerprints.

Similar fingerprints are found through an embedding. Each fingerprint is split into segments, and the popcount of
each segment is one coordinate. Flipping a bit changes one coordinate by one, so the Manhattan distance between two
embeddings is a lower bound on the Hamming distance, and a range join on the embeddings has no false negatives.

Popcounts concentrate around their mean, so a single grid with cells as wide as the join range would be heavily
skewed. The join instead uses several grids with unit-width cells, each over a subset of the coordinates. Points
within range differ in so few coordinates that they share a cell in at least one grid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    posexplode,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wardflow.functions.columns import ColumnOrName, constant_array
from wardflow.llm.batches import map_batches, map_slices, get_offsets, spans, whole_text
from wardflow.operators.graph import connected_components
from wardflow.operators.joins import lookup_join
from wardflow.operators.ordering import first_per_group
from wardflow.session import materialize_as_table

# Keys are fixed-width, so this limit corresponds to a broadcast hash table of about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000

# Cost model: shuffling one row costs about as much as this many comparisons.
_COMPARISONS_PER_SHUFFLED_ROW = 200
_MEMBERS_PER_SLICE = 1 << 17
_EDGES_PER_MERGE = 1 << 20


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching parameters. The last two fields only affect performance."""

    shingle_words: int = 3
    seed: int = 42
    max_distance: int = 3
    segment_bits: int = 2
    block_size: int = 1024
    """Cells with more fingerprints than this are split into blocks, and block pairs are compared in separate tasks."""

    def __post_init__(self) -> None:
        if (
            self.segment_bits not in (2, 4, 8, 16)
            or not 0 <= self.max_distance < 64 // self.segment_bits
        ):
            raise ValueError(
                "segment_bits must be 2, 4, 8 or 16 and give more segments than max_distance"
            )

    def grid_masks(self, num_fingerprints: int) -> np.ndarray:
        """Return one bitmask per grid, selecting the embedding bits that form its cell key.

        Coordinates are assigned to groups round-robin. Matching points differ in at most ``max_distance`` groups,
        so there is one grid for each way to omit that many. More groups mean more grids with sparser cells. Every
        group count finds the same edges, so the one with the lowest estimated cost for ``num_fingerprints`` is used.
        """
        width = self.segment_bits
        segment_masks = [(1 << width) - 1 << shift for shift in range(0, 64, width)]
        collision_prob = math.comb(2 * width, width) / 4**width

        def estimate_cost(num_groups: int) -> float:
            expected_cell_size = num_fingerprints * collision_prob ** (
                len(segment_masks) * (1 - self.max_distance / num_groups)
            )
            return math.comb(num_groups, self.max_distance) * (
                _COMPARISONS_PER_SHUFFLED_ROW + expected_cell_size
            )

        num_groups = min(
            range(self.max_distance + 1, len(segment_masks) + 1), key=estimate_cost
        )
        group_masks = [
            sum(segment_masks[group::num_groups]) for group in range(num_groups)
        ]
        return np.array(
            [
                sum(subset)
                for subset in combinations(group_masks, num_groups - self.max_distance)
            ],
            np.uint64,
        )


def compute_simhash(text: ColumnOrName, config: SimHash = SimHash()) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words are split on ASCII
    whitespace, and only A-Z are lowercased. Repeated shingles count once per occurrence. A text shorter than the
    shingle size is treated as a single shingle, and an empty or null text has fingerprint zero.
    """

    def hash_text(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(config.shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(config.seed)), ">u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2), "big", signed=True
        )

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_text(content) for content in texts.to_pylist()], pa.int64()
        )

    return map_slices(whole_text(text).cast("binary"), hash_batch, "long")


def find_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the minimum id in the row's connected component of near-duplicates. Empty and null texts are
    matched like any others. Rows with a null id are matched too but cannot label a component, so ``component_id``
    is null if every id in the component is null.
    """
    fingerprints = materialize_as_table(
        docs.select("doc_id", compute_simhash("text", config).alias("fingerprint"))
    )
    clusters = _cluster_fingerprints(fingerprints, "doc_id", config)
    component_ids = clusters.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    component_lookup = lookup_join(clusters, component_ids, ["group"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, component_lookup, ["fingerprint"])


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row per near-duplicate cluster with all its columns.

    The row with the smallest ``doc_id`` is kept (nulls last), and ties are broken by a row hash.
    Texts are shuffled only if there are too many duplicate keys to broadcast.
    """
    doc_id = col("doc_id").cast("long")
    key = struct(isnull(doc_id), doc_id, xxhash64(whole_text("text"))).alias("key")
    fingerprints = materialize_as_table(
        docs.select(key, compute_simhash("text", config).alias("fingerprint"))
    )
    canonical_keys = (
        _cluster_fingerprints(fingerprints, "key", config)
        .groupBy("group")
        .agg(F.min("key").alias("key"))
    )
    duplicate_keys = materialize_as_table(
        fingerprints.groupBy("key")
        .count()
        .join(canonical_keys, "key", "left")
        .filter("group IS NULL OR count > 1")
        .selectExpr("key", "group IS NOT NULL AS wins")
    )
    if duplicate_keys.count() <= MAX_BROADCAST_KEYS:
        duplicate_keys = broadcast(duplicate_keys)

    tiebreak_cols = [
        f"`{name}`"
        for name, dtype in docs.dtypes
        if name != "text" and "map<" not in dtype
    ]
    keyed_docs = docs.select(
        key, xxhash64(*tiebreak_cols).alias("draw"), struct("*").alias("row")
    )
    deduplicated = keyed_docs.join(duplicate_keys, "key", "left_anti")
    tied_keys = duplicate_keys.filter("wins")
    if not tied_keys.isEmpty():
        deduplicated = deduplicated.union(
            first_per_group(
                keyed_docs.join(tied_keys, "key", "left_semi"), ["key"], [col("draw")]
            )
        )
    return deduplicated.select("row.*")


def _cluster_fingerprints(df: DataFrame, id_col: str, config: SimHash) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``id_col`` and its connected component as ``group``."""
    distinct_df = materialize_as_table(
        df.groupBy("fingerprint").agg(F.min(id_col).alias(id_col))
    )
    components = connected_components(find_spanning_edges(distinct_df, config)).toDF(
        "fingerprint", "group"
    )
    return distinct_df.join(components, "fingerprint", "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )


def embed_fingerprint(column: str, segment_bits: int) -> Column:
    """Replace each segment of a fingerprint with the unary encoding of its popcount.

    The Manhattan distance between two embeddings then equals the Hamming distance between their encodings.
    """
    popcounts = {
        shift: f"bit_count(`{column}` >>> {shift} & {(1 << segment_bits) - 1})"
        for shift in range(0, 64, segment_bits)
    }
    return expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {popcount}) - 1, {shift})"
            for shift, popcount in popcounts.items()
        )
    )


def find_spanning_edges(
    distinct_df: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return spanning edges (``a``, ``b``) between the distinct ``fingerprint`` values.

    They produce the same connected components as the full set of near-duplicate pairs.
    """
    masks = config.grid_masks(distinct_df.count())
    members = (
        distinct_df.select(
            "fingerprint",
            embed_fingerprint("fingerprint", config.segment_bits).alias("point"),
        )
        .select(
            "*",
            posexplode(constant_array(masks.view(np.int64).tolist(), "long")).alias(
                "grid", "mask"
            ),
        )
        .selectExpr("grid", "point & mask AS cell", "fingerprint", "point")
    )
    num_blocks = ceil(F.count("*") / config.block_size).cast("int")
    skewed_cells = materialize_as_table(
        members.groupBy("grid", "cell")
        .agg(num_blocks.alias("blocks"))
        .filter("blocks > 1")
    )
    tiles = (
        members.join(skewed_cells, ["grid", "cell"], "left")
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "int(pmod(xxhash64(fingerprint), blocks)) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .groupBy(
            "grid",
            "cell",
            expr("bigint(least(own, other)) * blocks + greatest(own, other)"),
        )
        .agg(collect_list(struct("fingerprint", "point")).alias("members"))
        .filter("size(members) > 1")
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in spans(get_offsets(batch["members"]), _MEMBERS_PER_SLICE):
                yield _build_spanning_forest(
                    batch[start:stop], masks, config.max_distance
                )

    return map_batches(
        tiles.select("grid", "members"), generate_edges, "a long, b long"
    )


def _build_spanning_forest(
    tiles: pa.RecordBatch, masks: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return an edge from each matched fingerprint to the minimum of its component within these tiles.

    This keeps the output small for dense clusters.
    """
    members = tiles["members"].flatten()
    fingerprints, points = (
        members.field(name).to_numpy().view(np.uint64)
        for name in ("fingerprint", "point")
    )
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    pending_edges = []
    num_pending = 0
    for pairs in _iter_tile_edges(
        fingerprints,
        points,
        get_offsets(tiles["members"]),
        tiles["grid"].to_numpy(),
        masks,
        max_distance,
    ):
        pending_edges.append(node_indices[pairs])
        num_pending += pairs.shape[1]
        if num_pending >= _EDGES_PER_MERGE:
            roots = _union_pairs(roots, np.hstack(pending_edges))
            pending_edges = []
            num_pending = 0
    if pending_edges:
        roots = _union_pairs(roots, np.hstack(pending_edges))
    has_parent = roots != np.arange(len(nodes))
    nodes = nodes.view(np.int64)
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _iter_tile_edges(
    fingerprints: np.ndarray,
    points: np.ndarray,
    tile_offsets: np.ndarray,
    grids: np.ndarray,
    masks: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield the matching pairs within each tile as ``(2, n)`` index arrays.

    To avoid duplicates across grids, a pair is emitted only for the first grid in which it shares a cell.
    """
    tile_sizes = np.diff(tile_offsets)
    grids = np.repeat(grids, tile_sizes)
    tile_ends = np.repeat(tile_offsets[1:], tile_sizes)
    active = np.arange(len(points))
    for lag in count(1):
        active = active[active + lag < tile_ends[active]]
        if not len(active):
            return
        manhattan_distances = np.bitwise_count(points[active] ^ points[active + lag])
        candidates = active[manhattan_distances <= max_distance]
        hamming_distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + lag]
        )
        matches = candidates[hamming_distances <= max_distance]
        first_grid = (
            (points[matches] ^ points[matches + lag])[:, None] & masks == 0
        ).argmax(axis=1)
        matches = matches[first_grid == grids[matches]]
        yield np.stack([matches, matches + lag])


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the sets of all ``pairs`` with vectorized union-find.

    On both input and output, ``roots`` maps every node directly to the minimum node of its set.
    """
    while (pairs := roots[pairs][:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
