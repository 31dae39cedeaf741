"""Number parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_replace

from wardflow.functions.columns import ColumnOrName


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as an int, rounding half away from zero; null if invalid or over 32 bits."""
    digits = regexp_extract(text, r"^\s*+([+-]?(?:\d++\.?\d*+|\.\d++))\s*+\z", 1)
    return nullif(digits, lit("")).try_cast("decimal(11,0)").try_cast("int")


def format_decimal(value: Column, decimals: int) -> Column:
    """Round half up to ``decimals`` places and format without an exponent or zero padding: ``5.0``, ``0.25``."""
    scale = 10**decimals
    rounded = (F.round(value * scale) / scale).cast(f"decimal(38,{decimals})")
    return regexp_replace(rounded.cast("string"), r"(\.\d+?)0+$", "$1")
