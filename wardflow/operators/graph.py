"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, least, when

from wardflow.operators.joins import lookup_join
from wardflow.session import materialize_as_table


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with a ``component``, the ID of a representative node in that component.

    ``raw_edges_df`` has the columns ``a`` and ``b``; self-loops and edges with a null endpoint are ignored.

    Uses randomized contraction (Bögeholz, Brand and Todor, ICDE 2020). In each pass a node
    merges into the member of its neighborhood with the lowest hash. The graph shrinks by a constant
    factor on average, so even long chains take a logarithmic number of passes, each cheaper than the last.
    """
    edges_df = materialize_as_table(_normalize_edges(raw_edges_df))
    mappings: list[DataFrame] = []
    while not edges_df.isEmpty():
        mapping_df = materialize_as_table(
            _choose_merges(edges_df, pass_no=len(mappings))
        )
        mappings.append(mapping_df)
        edges_df = materialize_as_table(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges_df, "a", mapping_df), "b", mapping_df
                )
            )
        )

    components_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        components_df = _relabel_nodes(mapping_df, "component", components_df)
    return materialize_as_table(components_df)


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merges(edges_df: DataFrame, pass_no: int) -> DataFrame:
    adjacency_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    candidates = [
        expr(f"struct(xxhash64({pass_no}, {endpoint}) AS draw, {endpoint} AS winner)")
        for endpoint in ("node", "neighbour")
    ]
    representative = F.min(least(*candidates))["winner"]
    if pass_no % 2:
        # Merging leaves into their only neighbor collapses a star of any size in one pass. The endpoints
        # of an isolated edge would just swap labels, so this only runs on alternate passes.
        representative = when(count("*") == 1, F.min("neighbour")).otherwise(
            representative
        )
    return adjacency_df.groupBy("node").agg(representative.alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its representative in ``mapping_df``, leaving unmapped nodes unchanged."""
    joined_df = lookup_join(df, mapping_df.toDF(node_col, "_into"), [node_col])
    return joined_df.withColumn(node_col, coalesce("_into", node_col)).drop("_into")
