"""Whitespace and case normalization for manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    char_length,
    lit,
    lower,
    nullif,
    octet_length,
    trim,
    when,
)

from wardflow.functions.columns import ColumnOrName, as_column

# Unicode space separators (category Zs), which exclude tabs and line breaks.
SPACE_SEPARATORS = "".join(
    map(chr, [0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000])
)


def trimmed(column: ColumnOrName) -> Column:
    """Cast to string and trim surrounding space separators, returning null if the result is empty."""
    text = as_column(column).cast("string")
    # Fast path: nearly all values are ASCII, where a plain trim is equivalent and several times cheaper.
    is_ascii = octet_length(text) == char_length(text)
    stripped = when(is_ascii, trim(text)).otherwise(btrim(text, lit(SPACE_SEPARATORS)))
    return nullif(stripped, lit(""))


def standardized(column: ColumnOrName) -> Column:
    """Trim and lowercase a value, giving the normalized form used to match identifiers and labels."""
    return lower(trimmed(column))
