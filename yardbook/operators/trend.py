"""Trends in average liveweight, price per kg and price per head, by weight band."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.dates import week_start
from yardbook.functions.metrics import METRICS, TOTALS, lot_total_aggs, mean
from yardbook.operators.selection import Selection, filter_by_labels

# Default start date and metric for trend charts.
TREND_START = date(2024, 1, 1)
DEFAULT_METRIC = "avg_price_per_head"


def trend_lots(
    lots: DataFrame, selection: Selection | None = None, since: date = TREND_START
) -> DataFrame:
    """Return cleaned lots for a trend with a ``week`` column, ignoring the selection's window."""
    filtered = filter_by_labels(
        lots.filter(F.col("report_date") >= since), selection or Selection()
    )
    return filtered.withColumn("week", week_start("report_date"))


def _unpivoted_averages(
    lots: DataFrame, group_cols: list[str], metrics: Sequence[str]
) -> DataFrame:
    if unknown := set(metrics) - set(METRICS):
        raise ValueError(f"The metrics are {METRICS}, not {sorted(unknown)}")
    if not metrics:
        return _unpivoted_averages(lots, group_cols, METRICS).limit(0)
    averages = {metric: mean(metric) for metric in metrics}
    return (
        lots.groupBy(group_cols)
        .agg(*lot_total_aggs())
        .filter(F.col("heads") != 0)
        .withColumns(averages)
        .unpivot(group_cols, list(averages), "metric", "value")
    )


def weekly_trend(
    lots: DataFrame,
    selection: Selection | None = None,
    metrics: Sequence[str] = (DEFAULT_METRIC,),
    since: date = TREND_START,
) -> DataFrame:
    """Return weekly averages per band in long format, with ``metric`` and ``value`` columns.

    Weeks run Monday to Sunday. Groups with no lots or zero total heads are omitted.
    """
    return _unpivoted_averages(
        trend_lots(lots, selection, since), ["week", "weight_range"], metrics
    )


def focus_trends(
    lots: DataFrame,
    saleyards: Sequence[str],
    metrics: Sequence[str] = (DEFAULT_METRIC,),
    since: date = TREND_START,
) -> DataFrame:
    """Compute a separate ``weekly_trend`` for each given saleyard."""
    saleyard_lots = trend_lots(
        lots if saleyards else lots.limit(0), Selection().at(*saleyards), since
    )
    return _unpivoted_averages(
        saleyard_lots, ["saleyard", "week", "weight_range"], metrics
    )


def trend_matrix(
    trend: DataFrame,
    metric: str = DEFAULT_METRIC,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pivot one ``weekly_trend`` metric to a row per week and a column per band, for charting.

    ``columns`` maps the bands to include to their column names. If omitted, every band gets a
    column named after it, which requires an extra pass to find the distinct bands.
    """
    metric_rows = trend.filter(F.col("metric") == metric)
    if columns is None:
        return (
            metric_rows.groupBy("week")
            .pivot("weight_range")
            .agg(F.first("value"))
            .orderBy("week")
        )
    band = F.col("weight_range")
    band_aggs = (
        F.max(F.when(band == name, F.col("value"))).alias(alias)
        for name, alias in columns.items()
    )
    return (
        metric_rows.filter(band.isin(list(columns)))
        .groupBy("week")
        .agg(*band_aggs)
        .orderBy("week")
    )


def rolling_average(
    lots: DataFrame, days: int = 7, since: date = TREND_START
) -> DataFrame:
    """Compute trailing ``days``-day averages per band and sale date; null if total heads is zero.

    Lots are pre-aggregated by day, so each band's window partition holds one row per day.
    """
    daily_totals = (
        trend_lots(lots, since=since - timedelta(days=days - 1))
        .groupBy("weight_range", "report_date")
        .agg(*lot_total_aggs())
    )
    trailing_window = (
        Window.partitionBy("weight_range")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(1 - days, 0)
    )
    averages = (mean(metric).alias(metric) for metric in METRICS)
    return (
        daily_totals.withColumns(
            {name: F.sum(name).over(trailing_window) for name in TOTALS}
        )
        .filter(F.col("report_date") >= since)
        .select("weight_range", "report_date", "heads", *averages)
    )
