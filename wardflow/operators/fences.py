"""Optimizer barrier for the few places where predicate pushdown would duplicate work."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def add_pushdown_barrier(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Block pushdown of downstream filters on ``cols``. Rows are unchanged, but ``cols`` move to the end.

    Spark pushes a filter down by inlining the expressions it depends on, once per reference, and two
    branches with different pushed filters no longer share their scan and shuffle. Filters on a generator's
    output cannot be pushed below it, so ``cols`` are passed through a single-row generator.
    """
    quoted_cols = ", ".join(f"`{name}`" for name in cols)
    packed_df = df.selectExpr(
        f"* EXCEPT ({quoted_cols})", f"struct({quoted_cols}) AS _fenced"
    )
    return packed_df.selectExpr("* EXCEPT (_fenced)", "inline(array(_fenced))")
