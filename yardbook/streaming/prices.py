"""Live price tables built from a stream of lots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardbook.functions.metrics import METRICS, lot_total_aggs, averages_from_totals
from yardbook.operators.lots import priced_lots
from yardbook.operators.trend import TREND_START, trend_lots
from yardbook.sources.stored import KeyedTable
from yardbook.storage import materialize
from yardbook.streaming.batches import upsert_each_batch

_TREND_KEY = ["week", "category", "weight_range"]
_QUOTE_KEY = ["saleyard", "category", "weight_range"]
_QUOTE_BUCKETS = 16


def _trend_table(spark: SparkSession, root: str) -> KeyedTable:
    metric_fields = ", ".join(f"{name} double" for name in ("heads", *METRICS))
    schema = f"week date, category string, weight_range string, {metric_fields}"
    return KeyedTable(spark, root, schema, _TREND_KEY)


def keep_weekly_trend(
    lots: DataFrame,
    table: str,
    progress: str,
    since: date = TREND_START,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain averages by week, category and weight range, including updates to past weeks.

    The state holds one row of totals per group, and each batch writes only the groups it changed.
    """
    totals = trend_lots(lots, since=since).groupBy(_TREND_KEY).agg(*lot_total_aggs())
    averages = totals.select(*_TREND_KEY, "heads", *averages_from_totals())
    return upsert_each_batch(
        averages, _trend_table(lots.sparkSession, table), progress, every
    )


def read_weekly_trend(spark: SparkSession, table: str) -> DataFrame:
    """Read the output of ``keep_weekly_trend``, keeping groups with a non-zero head count."""
    return _trend_table(spark, table).read().filter(F.col("heads") != 0)


def _quote_table(spark: SparkSession, root: str) -> KeyedTable:
    key_fields = ", ".join(f"{name} string" for name in _QUOTE_KEY)
    schema = f"{key_fields}, report_date date, heads double, head_cents double"
    bucket = F.pmod(F.xxhash64("saleyard"), F.lit(_QUOTE_BUCKETS))
    return KeyedTable(spark, root, schema, _QUOTE_KEY, bucket)


def _latest_daily_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by day and return the latest day's totals for each quote key."""
    return (
        sales.groupBy(*_QUOTE_KEY, "report_date")
        .agg(F.sum("heads").alias("heads"), F.sum("head_cents").alias("head_cents"))
        .groupBy(_QUOTE_KEY)
        .agg(
            F.max("report_date").alias("report_date"),
            F.max_by("heads", "report_date").alias("heads"),
            F.max_by("head_cents", "report_date").alias("head_cents"),
        )
    )


def _quote_updates(new_quotes: DataFrame, stored_quotes: DataFrame) -> DataFrame:
    """Drop new quotes older than the stored quote, and add the stored totals when dates match."""
    total_cols = ["heads", "head_cents"]
    stored = stored_quotes.select(
        *_QUOTE_KEY, F.struct("report_date", *total_cols).alias("stored")
    )
    new_date = F.col("report_date")
    stored_date = F.col("stored.report_date")
    merged_totals = {
        name: F.col(name)
        + F.when(new_date == stored_date, F.col("stored")[name]).otherwise(0)
        for name in total_cols
    }
    return (
        new_quotes.join(stored, _QUOTE_KEY, "left")
        .filter(stored_date.isNull() | (new_date >= stored_date))
        .withColumns(merged_totals)
        .drop("stored")
    )


def keep_latest_quotes(
    lots: DataFrame, table: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest price for each saleyard, category and weight range.

    Lots with the quote's date are added to it, newer lots replace it and older lots are ignored.
    The output table serves as the state, so nothing is retained for superseded dates.
    """
    quotes_table = _quote_table(lots.sparkSession, table)
    sales = priced_lots(lots).select(
        *_QUOTE_KEY,
        "report_date",
        F.col("head_count").alias("heads"),
        (F.col("head_count") * F.col("avg_lwt_ckg")).alias("head_cents"),
    )

    def compute_updates(batch: DataFrame, label: str) -> DataFrame:
        new_quotes = materialize(_latest_daily_totals(batch))
        return _quote_updates(new_quotes, quotes_table.read(new_quotes))

    return upsert_each_batch(sales, quotes_table, progress, every, compute_updates)


def read_latest_quotes(spark: SparkSession, table: str) -> DataFrame:
    """Read the output of ``keep_latest_quotes`` and compute the head-weighted average price."""
    price = F.col("head_cents") / F.col("heads")
    return (
        _quote_table(spark, table)
        .read()
        .withColumn("price_ckg", price)
        .drop("head_cents")
    )
