"""Skew-tolerant row numbering and window operations.

A plain window sends all rows of a key to one task. Front-desk placeholder values and outages make
hot keys common in hospital data, so these operators split each group into blocks, process the
blocks in parallel and exchange only one summary row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    call_function,
    col,
    count,
    desc_nulls_first,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from wardflow.functions.columns import ColumnOrName, as_column, ascending
from wardflow.functions.frames import (
    preceding_rows_frame,
    cumulative_frame,
    full_partition_frame,
)
from wardflow.session import materialize

BLOCK_ROWS = 250_000
NUM_SALTS = 4096

# monotonically_increasing_id() stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], out: str, copies: bool = False
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ascending by ``order_by`` with nulls last.

    Rows are range-partitioned, sorted and checkpointed once, so a retried task cannot see different
    range boundaries. Each partition is then offset by the row count of the preceding partitions.

    Ties in ``order_by`` are numbered in arbitrary order. Set ``copies`` if there may be a large number
    of ties: input position is then used to spread them across partitions. In that case ``df`` must be
    read from files or a checkpoint, so that row positions are deterministic across task retries.
    """
    order = ascending(order_by)
    range_keys = order
    if copies:
        df = df.withColumn("_position", monotonically_increasing_id())
        range_keys = [*order, col("_position")]
    sorted_df = materialize(
        df.repartitionByRange(*range_keys)
        .sortWithinPartitions(*order)
        .withColumn("_position", monotonically_increasing_id())
    ).withColumn("_part", shiftright("_position", _POSITION_BITS))

    # This unpartitioned window sees only one row per shuffle partition, regardless of table size.
    preceding_window = preceding_rows_frame(Window.orderBy("_part"))
    offsets = (
        sorted_df.groupBy("_part")
        .count()
        .select("_part", F.sum("count").over(preceding_window).alias("_before"))
    )
    row_number = expr(
        f"coalesce(_before, 0) + _position - shiftleft(_part, {_POSITION_BITS}) + 1"
    )
    return (
        sorted_df.join(broadcast(offsets), "_part")
        .withColumn(out, row_number)
        .drop("_part", "_position", "_before")
    )


def row_block_id(row_number: ColumnOrName, block_rows: int = BLOCK_ROWS) -> Column:
    """Return a row's block ID, where each block holds at most ``block_rows`` consecutive row numbers."""
    return call_function("div", as_column(row_number), lit(block_rows))


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    running: str,
    total: str,
    weight: str | None = None,
) -> DataFrame:
    """Add the cumulative sum (``running``) and group sum (``total``) of ``weight``, grouped by ``keys``.

    Without a weight, these are the 1-based row number and the group size. Key matching is null-safe.
    Rows are ordered by ``block`` and then ``order_by``; a task processes one block of a group at a time.
    """
    blocked_df = df.withColumn("_piece", struct(*keys, block.alias("_block")))
    weight_sum = F.sum(weight) if weight else count("*")

    group_window = Window.partitionBy(*[f"_piece.{key}" for key in keys]).orderBy(
        "_piece._block"
    )
    block_offsets = (
        blocked_df.groupBy("_piece")
        .agg(weight_sum.alias("_amount"))
        .select(
            "_piece",
            "_amount",
            F.sum("_amount").over(preceding_rows_frame(group_window)).alias("_before"),
            F.sum("_amount").over(full_partition_frame(group_window)).alias("_total"),
        )
        .filter("_total != _amount")
        .drop("_amount")
    )
    block_window = Window.partitionBy("_piece").orderBy(*ascending(order_by))
    return (
        blocked_df.withColumns(
            {
                running: weight_sum.over(cumulative_frame(block_window)),
                total: weight_sum.over(full_partition_frame(block_window)),
            }
        )
        .join(block_offsets, "_piece", "left")
        .withColumns(
            {
                running: expr(f"`{running}` + coalesce(_before, 0)"),
                total: expr(f"coalesce(_total, `{total}`)"),
            }
        )
        .drop("_piece", "_before", "_total")
    )


def flag_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    out: str,
    from_end: bool = False,
) -> DataFrame:
    """Add a boolean that is true on exactly one row per group: the first by ``order_by``, or the last if ``from_end``.

    Rows are first ranked within salted buckets of their group. Only the top row of each bucket, at
    most ``NUM_SALTS`` per group, is then ranked again in a single task.
    """
    order = (
        [desc_nulls_first(name) for name in order_by]
        if from_end
        else ascending(order_by)
    )
    is_first = (
        F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order)) == 1
    )
    return (
        df.withColumn("_salt", pmod(xxhash64(*order_by), lit(NUM_SALTS)))
        .withColumn("_salt", when(~is_first, col("_salt")))
        .withColumn(out, is_first & isnull("_salt"))
        .drop("_salt")
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keep the first row of each group. Spark applies the limit within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def add_lag_lead(
    df: DataFrame,
    row_number: str,
    keys: Sequence[str],
    lag_cols: Mapping[str, ColumnOrName],
    lead_cols: Mapping[str, ColumnOrName] | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add values from the previous and next row within each group; null at group boundaries.

    ``row_number`` must come from :func:`add_global_row_number` with an ordering that starts with ``keys``.
    Each task processes one block of row numbers, plus a copy of the adjacent row on either side.
    """
    row_number_col = col(row_number)
    block_ids = array_distinct(
        array(
            *[
                row_block_id(row_number_col + offset, block_rows)
                for offset in (-1, 0, 1)
            ]
        )
    )
    window = Window.partitionBy("_block", *keys).orderBy(row_number)
    window_cols = {name: lag(value).over(window) for name, value in lag_cols.items()}
    window_cols |= {
        name: lead(value).over(window) for name, value in (lead_cols or {}).items()
    }
    return (
        df.withColumn("_block", explode(block_ids))
        .withColumns(window_cols)
        .filter(col("_block") == row_block_id(row_number_col, block_rows))
        .drop("_block")
    )
