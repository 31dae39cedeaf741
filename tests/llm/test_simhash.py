from __future__ import annotations

import re
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_component_ids,
    read_parquet_rows,
)
from tests.tables import create_df
from wardflow.llm import queries
from wardflow.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    embed_fingerprint,
    find_near_duplicates,
    find_spanning_edges,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            reference_component_ids(
                ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
            ),
        )
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def generate_similar_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by flipping 1-5 bits of an earlier one, using the first as the base half the time."""
    rng = Random(3)
    fingerprints = [2**64 - 1 - 0xF0F0F0F0]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ flip_mask
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize(
    "settings",
    [
        SimHash(),
        SimHash(block_size=16),
        SimHash(segment_bits=8),
        SimHash(max_distance=4),
    ],
)
@pytest.mark.parametrize("shuffle_cost", [200, 0.001], ids=["few grids", "many grids"])
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, settings, shuffle_cost
):
    monkeypatch.setattr(
        "wardflow.llm.simhash._COMPARISONS_PER_SHUFFLED_ROW", shuffle_cost
    )
    fingerprints = generate_similar_fingerprints(600)
    edge_rows = find_spanning_edges(
        create_df(
            spark,
            "fingerprint bigint",
            [(to_signed_int64(value),) for value in fingerprints],
        ),
        settings,
    ).collect()
    edges = {frozenset((a % 2**64, b % 2**64)) for a, b in edge_rows}
    assert reference_component_ids(
        fingerprints,
        lambda a, b: frozenset((fingerprints[a], fingerprints[b])) in edges,
    ) == reference_component_ids(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count()
        <= settings.max_distance,
    )


def test_grid_count_grows_with_corpus_size():
    assert [len(SimHash().grid_masks(10**power)) for power in (3, 7, 9, 11)] == [
        4,
        10,
        20,
        84,
    ]


def test_dense_cluster_yields_sparse_spanning_edges(spark):
    # Each of these 1,024 fingerprints has 175 neighbours within the Hamming distance threshold.
    assert find_spanning_edges(spark.range(1024).toDF("fingerprint")).count() < 5 * 1024


def test_embedding_stores_bit_count_per_segment(spark):
    embedding = (
        create_df(spark, "value bigint", [(to_signed_int64(0xF0A8_0000_0000_00D6),)])
        .select(embed_fingerprint("value", 4))
        .first()[0]
    )
    assert embedding % 2**64 == 0xF031_0000_0000_0073


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (30, "WORD\v"), (31, "nameless")], []],
    ids=["odd", "empty"],
)
def test_assigns_component_id_to_every_row(spark, rows):
    result_df = find_near_duplicates(create_documents_df(spark, rows))
    assert_same_rows(
        result_df,
        [
            (doc_id, to_signed_int64(value), component_id)
            for doc_id, value, component_id in brute_force_components(rows)
        ],
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_deduplication_keeps_one_row_per_component(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr("wardflow.llm.simhash.MAX_BROADCAST_KEYS", max_broadcast)
    expected = [
        (1, None),
        (3, "a b c"),
        (5, "twice"),
        (5, "another text"),
        (None, "no id"),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *expected,
            (2, " "),
            (4, "A  B  C"),
            (None, "a b c"),
            (5, "twice"),
            (None, "no id"),
            (None, "NO ID"),
        ],
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df.selectExpr("doc_id", "lower(text)"), expected)


def test_simhash_job_matches_brute_force(spark, small_dir):
    expected = brute_force_components(
        read_parquet_rows(small_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.simhash_components(spark, small_dir),
        [
            (doc_id, f"{value:016x}", component_id)
            for doc_id, value, component_id in expected
        ],
    )
