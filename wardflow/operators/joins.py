"""Join and union helpers. The joins tolerate key skew and only broadcast inputs with a known row count."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

# Hashed keys have a fixed width, so this limit caps the broadcast hash table at just over 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup_df``, which must have at most one row per key.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides of the join come
    directly from a shuffle, which is not the case when ``lookup_df`` was just aggregated by the same keys.
    Null-safe equality joins on derived keys, so each side gets its own shuffle and skew handling applies.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return df.join(lookup_df.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    num_key_rows: int,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Keep all rows of ``df`` whose keys occur in ``keys_df``, which has ``num_key_rows`` rows.

    This is a semi join on key hashes, so a rare collision can let false positives through. Up to
    ``max_keys`` rows, the hashes are broadcast and ``df`` is not shuffled; above that, both sides are shuffled.
    """
    key_hash = xxhash64(*keys)
    if num_key_rows <= max_keys:
        hashes_df = broadcast(keys_df.select(key_hash.alias("_wanted")))
    else:
        hashes_df = keys_df.select(*keys).distinct().select(key_hash.alias("_wanted"))
    return df.join(hashes_df, key_hash == col("_wanted"), "left_semi")


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
