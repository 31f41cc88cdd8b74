"""Cast, clean and filter lots for use by other operators.

The history stores raw labels. They are cleaned at query time, so changing a cleaning rule never
requires rewriting the history.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.dates import week_start
from yardbook.functions.numbers import finite, is_positive, parse_number
from yardbook.functions.text import clean_label, empty_as_null
from yardbook.schema import LABELS, MEASURES, STOCK_LABELS


@cache
def _map_columns(
    names: tuple[str, ...], change: Callable[[Column], Column]
) -> dict[str, Column]:
    """Apply ``change`` to each named column. Cached because it takes hundreds of JVM calls."""
    return {name: change(F.col(name)) for name in names}


def nullify_non_finite(lots: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null, for storing and comparing lots."""
    return lots.withColumns(_map_columns(MEASURES, finite))


def cast_line_fields(df: DataFrame) -> DataFrame:
    """Cast the twelve fields of a price line. Empty labels and unparseable numbers become null."""
    typed_columns = _map_columns(STOCK_LABELS, empty_as_null) | _map_columns(
        MEASURES, parse_number
    )
    return nullify_non_finite(df.withColumns(typed_columns))


def clean_labels(lots: DataFrame) -> DataFrame:
    """Strip labels and replace missing ones with the string ``nan``."""
    return lots.withColumns(_map_columns(LABELS, clean_label))


def clean_lots(lots: DataFrame) -> DataFrame:
    """Prepare lots for the dashboard by cleaning labels and nullifying non-finite measures."""
    return clean_labels(nullify_non_finite(lots))


def priced_lots(lots: DataFrame) -> DataFrame:
    """Keep dated lots with a positive head count and price per kg; clean labels, add ``week``."""
    is_valid = (
        F.col("report_date").isNotNull()
        & is_positive(F.col("head_count"))
        & is_positive(F.col("avg_lwt_ckg"))
    )
    return clean_labels(lots.filter(is_valid)).withColumn(
        "week", week_start("report_date")
    )
