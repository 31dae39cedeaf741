"""Reconciliation of manually entered KPI reports against the computed KPIs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    inline,
    isnull,
    lit,
    nullif,
    regexp_extract,
    when,
)

from wardflow.functions.columns import constant_array
from wardflow.operators.joins import lookup_join
from wardflow.session import materialize

KPI_KEY = ("kpi_name", "kpi_key")
DEFAULT_TOLERANCE = Decimal("0.01")

# A KPI table has nine rows plus one per top diagnosis, so a much larger input cannot be a single KPI table.
MAX_KPI_ROWS = 100_000

_EXACT_DECIMAL_TYPE = "decimal(37,17)"
_TOLERANCE_DECIMALS = 8


def _to_comparable_decimal(numeric_str: Column) -> Column:
    """Parse a numeric string as a decimal that compares correctly with any number of up to 16 decimal places.

    Extra digits are truncated rather than rounded, and a sticky digit 1 is appended if any of them is non-zero.
    """
    truncated = regexp_extract(numeric_str, r"^[^.]*+(?:\.\d{1,16})?", 0)
    return concat(
        truncated, when(numeric_str.rlike(r"\.\d{16}0*+[1-9]"), "1").otherwise("")
    ).try_cast(_EXACT_DECIMAL_TYPE)


def reconcile_kpis(
    actual: DataFrame,
    expected: DataFrame,
    tolerance: Decimal | float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compare each entry in the ``expected`` reports with the ``actual`` KPI table, and list omitted KPIs.

    An entry is a ``match`` if it deviates by at most ``tolerance`` times the computed value, in exact
    decimal arithmetic. Otherwise it is ``off``, ``not_comparable`` (either side is non-numeric) or
    ``unexpected`` (no such KPI). A computed KPI that is absent from a report is ``missing``.
    """
    tolerance = Decimal(str(tolerance))
    if not 0 <= tolerance < 100 or tolerance != round(tolerance, _TOLERANCE_DECIMALS):
        raise ValueError(
            f"the tolerance is a fraction from 0 to below 100 with at most {_TOLERANCE_DECIMALS} decimals"
        )
    computed = materialize(
        actual.selectExpr(*KPI_KEY, "kpi_value AS computed", "true AS is_computed")
    )
    keys = computed.select(*KPI_KEY).take(MAX_KPI_ROWS + 1)
    if len(keys) > MAX_KPI_ROWS:
        raise ValueError("the computed figures must be a single KPI table")

    kpi_key_array = constant_array(
        [key.asDict() for key in keys], "struct<kpi_name:string,kpi_key:string>"
    )
    required_keys = (
        expected.select("report_id")
        .distinct()
        .select("report_id", inline(kpi_key_array))
    )
    missing = lookup_join(
        required_keys,
        expected.select("report_id", *KPI_KEY).distinct(),
        ["report_id", *KPI_KEY],
        "left_anti",
    )
    entries = lookup_join(
        expected.unionByName(missing, allowMissingColumns=True),
        broadcast(computed),
        KPI_KEY,
    )

    reported = nullif(
        regexp_extract("kpi_value", r"^ *+([+-]?\d++(?:\.\d++)?) *+\z", 1), lit("")
    )
    deviation = _to_comparable_decimal(reported) - _to_comparable_decimal(
        col("computed")
    )
    max_deviation = F.abs(col("computed").try_cast("decimal(25,6)")) * lit(
        tolerance
    ).cast("decimal(10,8)")
    status = (
        when(isnull("entry_id"), "missing")
        .when(isnull("is_computed"), "unexpected")
        .when(isnull("difference"), "not_comparable")
        .when(F.abs(deviation) <= max_deviation.cast("decimal(38,17)"), "match")
        .otherwise("off")
    )
    return (
        entries.withColumns(
            {
                "reported_value": reported.cast("double"),
                "computed_value": col("computed").try_cast("double"),
            }
        )
        .withColumn(
            "difference",
            coalesce(deviation.cast("double"), expr("reported_value - computed_value")),
        )
        .withColumn("status", status)
        .select(
            "report_id",
            "entry_id",
            *KPI_KEY,
            "reported_value",
            "computed_value",
            "difference",
            "status",
        )
    )
