"""Order-independent checksums for comparing sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count

from wardflow.functions.columns import row_hash


def checksum_agg(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that combines the row count and the sum of row hashes into a string."""
    return concat_ws(":", count("*"), F.sum(row_hash(columns).cast("decimal(28,0)")))


def compute_checksum(df: DataFrame) -> str:
    return df.agg(checksum_agg(df.columns)).first()[0]
