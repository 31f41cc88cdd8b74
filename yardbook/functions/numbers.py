"""Number parsing and formatting. A missing number is always null, never NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "5d", "inf" and hexadecimal, none of which is a valid price.
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def finite(number: Column) -> Column:
    """Convert NaN and infinities to null. Spark orders NaN above infinity, so one check suffices."""
    return F.when(F.abs(number) < math.inf, number)


def is_positive(number: Column) -> Column:
    """Check that a number is finite and positive, in a form that supports Parquet pushdown."""
    return (number > 0) & (number < math.inf)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if invalid and infinity on overflow."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def two_decimals(number: Column) -> Column:
    """Format a number for display, such as ``1,300.00``. Adding zero normalizes negative zero."""
    return F.format_number(number + 0.0, 2)
