"""Tests for column expressions, checked against plain Python results."""

import math
from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import table
from yardbook.functions.dates import (
    parse_day_first,
    parse_file_name_date,
    utc_day,
    week_start,
)
from yardbook.functions.numbers import finite, is_positive, parse_number, two_decimals
from yardbook.functions.text import WHITE_SPACE, clean_label, strip


def apply(spark, column_fn, data_type, values):
    df = table(spark, f"value {data_type}", ((value,) for value in values))
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def check(spark, column_fn, data_type, cases):
    assert dict(zip(cases, apply(spark, column_fn, data_type, cases))) == cases


@settings(max_examples=8, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text(WHITE_SPACE + "a!~é\x7f\N{COW}\N{ZERO WIDTH SPACE}"), min_size=50
    )
)
def test_strip_removes_only_leading_and_trailing_whitespace(spark, texts):
    assert apply(spark, strip, "string", texts) == [
        text.strip(WHITE_SPACE) for text in texts
    ]


def test_clean_label_maps_only_null_to_nan(spark):
    check(
        spark,
        clean_label,
        "string",
        {None: "nan", " ": "", "\tCow\xa0": "Cow", "N/A": "N/A"},
    )


def test_parses_only_finite_decimal_numbers(spark):
    valid = {"12": 12, "12.0": 12, " -1.2e+03\t": -1200, ".5": 0.5, "+5.": 5}
    invalid = ["", "7\xa0", *"NQ - . 5d 0x1p3 inf NaN $900 1,900 1e999".split()]
    cases = valid | dict.fromkeys(invalid)
    check(spark, lambda text: finite(parse_number(text)), "string", cases)


def test_nan_and_infinity_are_not_positive(spark):
    values = [1.0, 0.0, -1.0, math.nan, math.inf, None]
    assert apply(spark, is_positive, "double", values) == [
        True,
        False,
        False,
        False,
        False,
        None,
    ]


def test_formats_numbers_with_two_decimals_and_thousands_separators(spark):
    values = [1300.0, 2.675, 0.125, -1234567.891]
    assert apply(spark, two_decimals, "double", values) == [
        f"{value:,.2f}" for value in values
    ]
    assert apply(spark, two_decimals, "double", [-0.0]) == ["0.00"]


def test_date_parsers_return_null_for_invalid_dates_and_formats(spark):
    day = date(2024, 2, 9)
    invalid = [
        "29/02/2025",
        "9/2/24",
        "2024-02-09",
        "09/02/2024 x",
        "1/1/0000",
        "009/2/2024",
        "",
    ]
    cases = {"09/02/2024": day, "9/2/2024": day} | dict.fromkeys(invalid)
    check(spark, parse_day_first, "string", cases)
    check(spark, parse_file_name_date, "string", {"09-02-2024": day, "9-2-2024": None})


def test_week_start_is_monday_before_and_after_unix_epoch(spark):
    start_dates = (date(1969, 12, 20), date(2024, 12, 25))
    days = [start + timedelta(offset) for start in start_dates for offset in range(15)]
    check(
        spark, week_start, "date", {day: day - timedelta(day.weekday()) for day in days}
    )


def test_utc_day_converts_timestamp_to_utc_date(spark):
    timestamps = [
        datetime(2025, 3, 31, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 59),
    ]
    check(spark, utc_day, "timestamp", {ts: ts.date() for ts in timestamps})
