"""Test column expressions on synthetic and malformed values."""

from __future__ import annotations

import re
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.tables import create_df
from wardflow.functions.dates import completed_years, parse_date, utc_date, utc_hour
from wardflow.functions.numbers import format_decimal, parse_whole_number
from wardflow.functions.text import standardized, trimmed

quick_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, f"position int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(
            df.select("position", function(F.col("value"))).collect()
        )
    ]


def assert_function_outputs(spark, function, expected: dict, data_type="string"):
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, list(expected), data_type),
            )
        )
        == expected
    )


def test_trimmed_removes_only_space_separators(spark):
    expected = {
        "\N{NO-BREAK SPACE} A b\N{IDEOGRAPHIC SPACE}": "A b",
        " x ": "x",
        " \N{EM SPACE}": None,
        "": None,
    }
    unchanged_inputs = ["\tx\n", "\N{ZERO WIDTH SPACE}x", None]
    assert_function_outputs(
        spark, trimmed, expected | {text: text for text in unchanged_inputs}
    )


def test_standardized_lowercases_and_preserves_accents(spark):
    assert_function_outputs(
        spark, standardized, {" STRÖKE ": "ströke", "ICU": "icu", " ": None}
    )


def test_parse_date_edge_cases(spark):
    expected = {
        "01-02-2025": date(2025, 2, 1),
        "1-2-2025": date(2025, 2, 1),
        "\t29-02-2024\r\n": date(2024, 2, 29),
        "01-02-25": date(25, 2, 1),
        "01-02-0025": date(25, 2, 1),
        "10-10-1582": date(1582, 10, 10),
    }
    invalid_dates = [
        "29-02-2025",
        "01-02-0000",
        "1-2-0",
        "01/02/2025",
        "2025-02-01",
        "01-02-20255",
        "01-02-2025 10:00",
    ]
    invalid_dates += [
        "01-02-2025\N{LINE SEPARATOR}",
        "\N{ARABIC-INDIC DIGIT ONE}-02-2025",
        "1T-02-2025",
        "epoch",
        "",
        None,
    ]
    assert_function_outputs(spark, parse_date, expected | dict.fromkeys(invalid_dates))


def test_parse_date_custom_formats(spark):
    assert_function_outputs(
        spark,
        lambda col: parse_date(col, "M/d/y"),
        {"02/01/2025": date(2025, 2, 1), "13/1/2025": None},
    )
    assert_function_outputs(
        spark,
        lambda col: parse_date(col, "y.M.d"),
        {"2025.02.01": date(2025, 2, 1), "2025x2x1": None},
    )
    with pytest.raises(ValueError, match="date layout"):
        parse_date("value", "dd-MM-yyyy")


@quick_settings
@given(
    st.lists(
        st.from_regex(r"\t?[0-3]?[0-9]-[01]?[0-9]-[0-9]{1,5} ?x?", fullmatch=True),
        min_size=40,
    )
)
def test_parse_date_matches_python_reference(spark, texts):
    def parse_date_in_python(text):
        match = re.fullmatch(r"\s*(\d\d?)-(\d\d?)-(\d{1,4})\s*", text)
        try:
            return match and date(*map(int, reversed(match.groups())))
        except ValueError:
            return None

    assert evaluate_column_function(spark, parse_date, texts) == [
        parse_date_in_python(text) for text in texts
    ]


def test_parse_whole_number_edge_cases(spark):
    expected = {
        "5.0": 5,
        "4.5": 5,
        "-4.5": -5,
        "+.5": 1,
        "7.": 7,
        "\t3\n": 3,
        "0" * 50 + "12": 12,
        "0.4" + "9" * 50: 0,
    }
    expected |= {"-2147483648.4": -(2**31), "2147483647.5": None, "9" * 50: None}
    assert_function_outputs(
        spark,
        parse_whole_number,
        expected | dict.fromkeys(["3 days", "1e3", ".", "-", "1.2.3", "", None]),
    )


@quick_settings
@given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{1,8}(\.[0-9]{0,6})?", fullmatch=True), min_size=40
    )
)
def test_parse_whole_number_rounds_half_away_from_zero(spark, texts):
    expected = [int(Decimal(text).quantize(1, ROUND_HALF_UP)) for text in texts]
    assert evaluate_column_function(spark, parse_whole_number, texts) == expected


def test_format_decimal_omits_exponent_and_zero_padding(spark):
    assert_function_outputs(
        spark,
        lambda col: format_decimal(col, 3),
        {8001 / 2000: "4.0", 100.0: "100.0", 0.0625: "0.063"},
        "double",
    )
    expected = {
        429 / 2000: "0.2145",
        123e-6: "0.000123",
        1e-6: "0.000001",
        0.0: "0.0",
        None: None,
    }
    assert_function_outputs(
        spark, lambda col: format_decimal(col, 6), expected, "double"
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    expected = {
        date(2025, 2, 28): 24,
        date(2025, 3, 1): 25,
        date(2024, 2, 29): 24,
        date(2000, 2, 28): None,
    }
    assert_function_outputs(
        spark,
        lambda col: completed_years(lit(date(2000, 2, 29)), col),
        expected,
        "date",
    )


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 1, 1, 0, 30, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc),
    ]
    assert evaluate_column_function(spark, utc_date, timestamps, "timestamp") == [
        date(2025, 1, 1),
        date(1969, 12, 31),
    ]
    assert evaluate_column_function(spark, utc_hour, timestamps, "timestamp") == [0, 23]
