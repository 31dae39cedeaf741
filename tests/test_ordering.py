"""Test skew-resistant operators against plain Python, using small blocks so that groups span many of them."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.compare import assert_same_rows
from tests.tables import create_df, settings
from wardflow.functions.columns import encode_sort_key
from wardflow.operators.graph import connected_components
from wardflow.operators.joins import prefilter_by_keys
from wardflow.operators.ordering import (
    flag_first,
    add_global_row_number,
    row_block_id,
    add_running_total,
    add_lag_lead,
)
from wardflow.operators.quantiles import exact_percentiles

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def nulls_last(row):
    return [(value is None, value) for value in row]


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    keys = ["hot"] * 4 + [
        None,
        "a",
        "\N{HOSPITAL}",
        "\N{FULLWIDTH LATIN SMALL LETTER A}",
    ]
    random_rows = [
        (rng.choice(keys), rng.choice([None, 7, 7, rng.randrange(99)]))
        for _ in range(400)
    ]
    return [*random_rows, ("solo", 1)]


@pytest.fixture(scope="module")
def numbered(spark, rows):
    with settings(spark, NO_COALESCE_CONF):
        return add_global_row_number(
            create_df(spark, "key string, value int", rows),
            ["key", "value"],
            "number",
            copies=True,
        )


@pytest.fixture(scope="module")
def groups(rows):
    """Map each key to its sorted list of (value, global row number) pairs."""
    grouped = defaultdict(list)
    for row_number, (key, value) in enumerate(sorted(rows, key=nulls_last), start=1):
        grouped[key].append((value, row_number))
    return grouped


def test_rows_are_numbered_by_code_point_with_nulls_last(numbered, groups):
    assert_same_rows(
        numbered,
        [(key, *member) for key, members in groups.items() for member in members],
    )


def test_encoded_sort_key_preserves_multi_column_ordering(spark):
    texts = [
        None,
        "",
        " ",
        "~",
        "a",
        "a\x00",
        "a b",
        "\N{HOSPITAL}",
        "\N{FULLWIDTH LATIN SMALL LETTER A}",
    ]
    pairs = list(itertools.product(texts, repeat=2))
    sorted_df = create_df(spark, "a string, b string", pairs).orderBy(
        encode_sort_key(["a", "b"])
    )
    assert sorted_df.collect() == sorted(pairs, key=nulls_last)


def test_duplicate_rows_are_distributed_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = add_global_row_number(
            spark.range(4000).select(lit("same").alias("key")),
            ["key"],
            "number",
            copies=True,
        )
        row_partitions = numbered_df.select("number", spark_partition_id()).collect()
    assert sorted(row_number for row_number, _ in row_partitions) == list(
        range(1, 4001)
    )
    assert max(Counter(partition for _, partition in row_partitions).values()) < 2000


def test_running_totals_continue_across_blocks(numbered, groups):
    totals_df = add_running_total(
        numbered,
        ["key"],
        row_block_id("number", 7),
        ["number"],
        "so_far",
        "all",
        weight="number",
    )
    expected = [
        (
            key,
            value,
            row_number,
            sum(n for _, n in members[: i + 1]),
            sum(n for _, n in members),
        )
        for key, members in groups.items()
        for i, (value, row_number) in enumerate(members)
    ]
    assert_same_rows(totals_df, expected)


@pytest.mark.parametrize("block_rows", [1, 7])
def test_lag_and_lead_cross_block_boundaries(numbered, groups, block_rows):
    lag_lead_df = add_lag_lead(
        numbered,
        "number",
        ["key"],
        {"before": "number"},
        {"after": "number"},
        block_rows,
    )
    expected = [
        (
            key,
            value,
            row_number,
            row_number - 1 if i else None,
            row_number + 1 if i < len(members) - 1 else None,
        )
        for key, members in groups.items()
        for i, (value, row_number) in enumerate(members)
    ]
    assert_same_rows(lag_lead_df, expected)


@pytest.mark.parametrize("from_end", [False, True])
def test_flag_first_marks_one_row_per_group_despite_duplicates(
    spark, rows, groups, from_end
):
    flagged_df = flag_first(
        create_df(spark, "key string, value int", rows),
        ["key"],
        ["value"],
        "is_first",
        from_end,
    )
    expected = [
        (key, value, i == (len(members) - 1 if from_end else 0))
        for key, members in groups.items()
        for i, (value, _) in enumerate(members)
    ]
    assert_same_rows(flagged_df, expected)


@pytest.mark.parametrize("max_keys", [0, 10])
def test_prefilter_keeps_whole_groups_with_or_without_broadcast(spark, rows, max_keys):
    keys_df = create_df(spark, "key string", [("hot",), ("hot",), (None,), ("absent",)])
    filtered_df = prefilter_by_keys(
        create_df(spark, "key string, value int", rows), keys_df, ["key"], 4, max_keys
    )
    assert_same_rows(filtered_df, [row for row in rows if row[0] in ("hot", None)])


def test_percentiles_are_exact_across_blocks(spark):
    rng = Random(2)
    value_counts = [
        (rng.choice("aab"), rng.randrange(-50, 200) * 1000, rng.randrange(1, 4))
        for _ in range(300)
    ]
    value_counts += [("single", 5, 1), ("unmeasured", None, 3)]
    fractions = {"low": 0.0, "median": 0.5, "p90": 0.9, "p997": 0.997, "high": 1.0}
    result_df = exact_percentiles(
        create_df(spark, "key string, value bigint, count bigint", value_counts),
        ["key"],
        "value",
        fractions,
    )
    values_by_key = {
        key: [v for k, v, n in value_counts if k == key for _ in range(n)]
        for key in ("a", "b", "single")
    }
    assert_same_rows(
        result_df,
        [
            (key, *np.quantile(values, list(fractions.values())))
            for key, values in values_by_key.items()
        ],
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = [f"c{i}" for i in Random(3).sample(range(1000), 300)]
    star = [f"s{i}" for i in range(100)]
    cycle = ["x", "y", "z"]
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[7]) for leaf in star],
        *zip(cycle, [*cycle[1:], cycle[0]]),
        ("y", "x"),
    ]
    edges += [("o", "o"), ("n", None)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, "a string, b string", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(cycle),
        set(star),
        set(chain),
    ]


def test_connected_components_converges_on_chain_requiring_many_iterations(spark):
    components_df = connected_components(
        spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert_same_rows(
        components_df.groupBy("component").count().select("count"), [(50_001,)]
    )
