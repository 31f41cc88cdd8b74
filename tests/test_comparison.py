"""Tests that assert_rows, which the other tests rely on, detects every kind of mismatch."""

import math
from datetime import timedelta

import pytest

from tests.builders import NOON, table
from tests.comparison import assert_rows

SCHEMA = "name string, value double, at timestamp"
ROWS = [("a", 1.0, NOON), ("a", 1.0, NOON), (None, None, None)]


def test_ignores_row_order_and_floating_point_noise(spark):
    assert_rows(table(spark, SCHEMA, ROWS), [ROWS[2], ("a", 1 + 1e-12, NOON), ROWS[0]])


@pytest.mark.parametrize(
    "other",
    [
        ROWS[1:],
        [ROWS[0], ROWS[2], ROWS[2]],
        [("a ", 1.0, NOON), *ROWS[1:]],
        [("a", 1.000001, NOON), *ROWS[1:]],
        [("a", 1.0, NOON + timedelta(microseconds=1)), *ROWS[1:]],
        [*ROWS[:2], ("", None, None)],
        [*ROWS[:2], (None, math.nan, None)],
    ],
)
def test_raises_on_mismatched_rows(spark, other):
    with pytest.raises(AssertionError):
        assert_rows(table(spark, SCHEMA, ROWS), other)
