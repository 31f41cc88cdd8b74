"""Track restatements of published weekly prices caused by late and corrected reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.dates import utc_day
from yardbook.functions.metrics import lot_total_aggs
from yardbook.operators.extract import extract_lots
from yardbook.operators.lots import nullify_non_finite
from yardbook.operators.trend import TREND_START, trend_lots
from yardbook.schema import LOT_COLUMNS

_CELL_KEY = ["week", "weight_range"]


def price_revisions(
    lots: DataFrame, deliveries: DataFrame, since: date = TREND_START
) -> DataFrame:
    """Return the price per head before and after lots were added, per week, band and UTC day.

    The distinct ``lots`` form the baseline. Any other lot is added on the day it first landed, so
    redelivering a file has no effect. A price is null while its total head count is 0.
    """
    landed = extract_lots(deliveries).select(
        *LOT_COLUMNS, utc_day("landed_at").alias("landed_on")
    )
    is_new_lot = F.count("*") == F.count("landed_on")
    all_lots = (
        nullify_non_finite(lots.select(*LOT_COLUMNS))
        .unionByName(landed, allowMissingColumns=True)
        .groupBy(*LOT_COLUMNS)
        .agg(F.when(is_new_lot, F.min("landed_on")).alias("revised_on"))
    )
    # A cell has one row per revision day, preceded by a null-dated row for its baseline lots.
    revision_window = Window.partitionBy(_CELL_KEY).orderBy(
        F.asc_nulls_first("revised_on")
    )

    def cumulative_price(frame_end: int) -> Column:
        frame = revision_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.try_divide(F.sum("dollars").over(frame), F.sum("heads").over(frame))

    daily_totals = (
        trend_lots(all_lots, since=since)
        .groupBy(*_CELL_KEY, "revised_on")
        .agg(*lot_total_aggs())
    )
    return daily_totals.select(
        *_CELL_KEY,
        "revised_on",
        F.col("lot_count").alias("lots_added"),
        cumulative_price(-1).alias("price_before"),
        cumulative_price(0).alias("price_after"),
    ).filter(F.col("revised_on").isNotNull())
