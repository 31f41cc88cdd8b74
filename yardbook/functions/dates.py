"""Date parsing, truncation and formatting, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats for stored text, file names and display.
STORED_DATE = "dd/MM/yyyy"
FILE_NAME_DATE = "dd-MM-yyyy"
DISPLAY_DATE = "d MMMM yyyy"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def parse_day_first(text: Column) -> Column:
    """Parse a D/M/YYYY date with optional leading zeros, returning null if invalid."""
    return F.when(
        text.rlike(r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"), F.try_to_date(text, "d/M/yyyy")
    )


def parse_file_name_date(text: Column) -> Column:
    """Parse a DD-MM-YYYY date, returning null if invalid."""
    return F.when(
        text.rlike(r"\A\d\d-\d\d-(?!0000)\d{4}\z"), F.try_to_date(text, FILE_NAME_DATE)
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(day, F.pmod(F.unix_date(day) + 3, F.lit(7)))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_key(day: Column) -> Column:
    """Return the YYYYMM partition key, such as 202504, or 0 for a null date."""
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def day_key(day: Column) -> Column:
    """Return ``month_key`` followed by a two-digit day, such as 20250416, or 0 for a null date."""
    return month_key(day).cast("bigint") * 100 + F.coalesce(F.dayofmonth(day), F.lit(0))


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    micros = F.unix_micros(instant)
    bucket_micros = F.lit(bucket_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))
