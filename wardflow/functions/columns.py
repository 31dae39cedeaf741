"""Column helpers for literals, flags, sort orders and hashing."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    expr,
    from_json,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def constant_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal. Constant-folding one JSON string plans much faster than one literal per element."""
    return from_json(
        lit(json.dumps(list(values))), f"array<{element_type}>", {"mode": "FAILFAST"}
    )


def lookup_value(
    key: ColumnOrName, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    lookup_map = map_from_arrays(
        constant_array(mapping), constant_array(mapping.values(), value_type)
    )
    return try_element_at(lookup_map, as_column(key))


def flag(condition: Column | str) -> Column:
    """Return 1 where ``condition`` (a column or SQL expression) is true, otherwise 0. Never returns null."""
    return when(
        expr(condition) if isinstance(condition, str) else condition, 1
    ).otherwise(0)


def ascending(columns: Iterable[str]) -> list[Column]:
    """Return sort expressions in the project's standard order: ascending, nulls last."""
    return [asc_nulls_last(name) for name in columns]


def encode_sort_key(columns: Iterable[str]) -> Column:
    """Encode string ``columns`` as a single storable sort key that matches the :func:`ascending` order.

    Hex encoding preserves byte order. The space separator sorts before hex digits and the null marker after them.
    """
    return concat_ws(
        " ", *[expr(f"coalesce(hex(string(`{name}`)), '~')") for name in columns]
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``columns``. Spark's hash skips nulls, so null indicators are hashed as well."""
    return xxhash64(*columns, *[isnull(name) for name in columns])


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or an empty string if none are."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
