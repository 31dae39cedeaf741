"""Safe date parsing, age calculation and UTC date parts of timestamps."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    dayofmonth,
    lit,
    lpad,
    month,
    nullif,
    pmod,
    regexp_extract,
    rlike,
    substring,
    trunc,
    unix_micros,
    when,
    year,
)

from wardflow.config import Period
from wardflow.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_FIELD_WIDTHS = {"d": 2, "M": 2, "y": 4}


def parse_date(text: ColumnOrName, layout: str = "d-M-y") -> Column:
    """Parse a date string in ``layout``, such as ``d-M-y`` or ``M/d/y``, returning null if it does not match.

    Leading zeros are optional and surrounding ASCII whitespace is ignored. Two-digit years are not expanded,
    so ``01-02-25`` parses as year 25. Invalid dates and year 0 return null.
    """
    fields, separator = layout[::2], layout[1:2]
    if sorted(fields) != sorted(_DATE_FIELD_WIDTHS) or layout != separator.join(fields):
        raise ValueError(
            f"a date layout is d, M and y joined by one separator, not {layout!r}"
        )
    join_regex = re.escape(separator).join

    def to_iso(get_field) -> Column:
        return concat(
            get_field("y"), lit("-"), get_field("M"), lit("-"), get_field("d")
        )

    # Fast path: most dates are zero-padded, and slicing them by position avoids three regex extractions.
    padded_layout = separator.join(
        field * _DATE_FIELD_WIDTHS[field] for field in fields
    )
    padded_regex = (
        "^"
        + join_regex(r"[1-9]\d\d\d" if field == "y" else r"\d\d" for field in fields)
        + r"\z"
    )
    lenient_regex = (
        r"^\s*"
        + join_regex(rf"(\d{{1,{_DATE_FIELD_WIDTHS[field]}}})" for field in fields)
        + r"\s*\z"
    )

    def slice_field(field: str) -> Column:
        return substring(
            text, padded_layout.index(field) + 1, _DATE_FIELD_WIDTHS[field]
        )

    def extract_field(field: str) -> Column:
        digits = regexp_extract(text, lenient_regex, fields.index(field) + 1)
        return nullif(lpad(digits, 4, "0"), lit("0000")) if field == "y" else digits

    return (
        when(rlike(text, lit(padded_regex)), to_iso(slice_field))
        .otherwise(to_iso(extract_field))
        .try_cast("date")
    )


def in_period(day: ColumnOrName, period: Period) -> Column:
    """Return whether ``day`` falls within ``period``, or null if ``day`` is null."""
    day = as_column(day)
    return (day >= lit(period.start)) & (day < lit(period.end))


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def completed_years(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the age on ``as_of``, or null before birth. A 29 February birthday falls on 1 March in non-leap years."""

    def month_and_day(day: ColumnOrName) -> Column:
        return month(day) * 100 + dayofmonth(day)

    before_birthday = (month_and_day(as_of) < month_and_day(birth_date)).cast("int")
    return when(
        as_column(birth_date) <= as_column(as_of),
        year(as_of) - year(birth_date) - before_birthday,
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def midnight_micros(day: date) -> int:
    """Return 00:00 UTC on ``day`` as microseconds since the Unix epoch."""
    return (day - date(1970, 1, 1)).days * MICROS_PER_DAY


def utc_date(instant: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor_div(unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def utc_hour(instant: ColumnOrName) -> Column:
    return pmod(floor_div(unix_micros(instant), MICROS_PER_HOUR), lit(24)).cast("int")
