"""Weight-band summaries: head-weighted liveweight and prices per band, and overall."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.metrics import (
    METRICS,
    lot_total_aggs,
    averages_from_totals,
    rollup_total_aggs,
)
from yardbook.functions.numbers import two_decimals
from yardbook.operators.joins import join_on
from yardbook.operators.selection import WINDOWS, Selection, select_lots
from yardbook.schema import LABELS

# The total row label and column headings that users of the summary expect.
GRAND_TOTAL = "Grand Total"
DISPLAY_HEADINGS = {
    "weight_range": "Weight Range",
    "avg_liveweight_kg": "Sum of Av LW",
    "avg_price_per_kg": "Sum of Av c/kg LW",
    "avg_price_per_head": "Sum of Av $/hd",
}

SUMMARY_COLUMNS = ("weight_range", "is_total", *METRICS)


def summarise_totals(totals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Roll up pre-aggregated totals into one summary per combination of ``group_cols``.

    The total row is computed from the totals, never from the band averages, and empty groups have
    no total row. The result includes ``lot_count`` and ``heads`` as well as ``SUMMARY_COLUMNS``.
    """
    is_total = F.col("is_total")
    return (
        totals.groupingSets(
            [[*group_cols, "weight_range"], [*group_cols]], *group_cols, "weight_range"
        )
        .agg((F.grouping("weight_range") == 1).alias("is_total"), *rollup_total_aggs())
        .withColumn(
            "weight_range",
            F.when(is_total, GRAND_TOTAL).otherwise(F.col("weight_range")),
        )
        .select(
            *group_cols,
            "weight_range",
            is_total,
            "lot_count",
            "heads",
            *averages_from_totals()
        )
    )


def summarise_lots(
    selected_lots: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Summarise cleaned lots, pre-aggregating so the grouping sets expand band totals, not lots."""
    return summarise_totals(
        selected_lots.groupBy(*group_cols, "weight_range").agg(*lot_total_aggs()),
        group_cols,
    )


def band_summary(selected_lots: DataFrame) -> DataFrame:
    """Summarise one selection, numbering bands in lexicographic order with the total row last."""
    # The unpartitioned window is safe: it holds one row per band regardless of the lot count.
    position = F.row_number().over(Window.orderBy("is_total", "weight_range"))
    return summarise_lots(selected_lots).select(
        position.alias("position"), *SUMMARY_COLUMNS
    )


def display_summary(summary: DataFrame, headings: bool = False) -> DataFrame:
    """Format a ``band_summary`` as text, optionally renaming columns to their display headings."""
    formatted_metrics = (
        two_decimals(F.col(metric)).alias(metric) for metric in METRICS
    )
    formatted = summary.select("position", "weight_range", *formatted_metrics)
    return formatted.withColumnsRenamed(DISPLAY_HEADINGS) if headings else formatted


def window_summaries(
    lots: DataFrame, as_of: date, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Summarise every saleyard over each trailing window in a single scan.

    The windows are nested, so each lot is aggregated once in the shortest window containing it.
    Those totals are then reused for the longer windows.
    """
    shortest_window = F.coalesce(
        *(F.when(Selection(as_of, days).in_window(), days) for days in sorted(windows))
    )
    totals = (
        select_lots(lots, Selection(as_of, max(windows)))
        .groupBy("saleyard", "weight_range", shortest_window.alias("shortest"))
        .agg(*lot_total_aggs())
        .withColumn("window_days", F.explode(F.lit(sorted(set(windows)))))
        .filter(F.col("window_days") >= F.col("shortest"))
    )
    return summarise_totals(totals, ["saleyard", "window_days"]).drop("lot_count")


def focus_summaries(
    lots: DataFrame, selection: Selection, saleyards: Sequence[str]
) -> DataFrame:
    """Summarise the selection for each given saleyard, overriding its saleyard filter."""
    saleyard_lots = select_lots(
        lots if saleyards else lots.limit(0), selection.at(*saleyards)
    )
    return summarise_lots(saleyard_lots, ["saleyard"]).select(
        "saleyard", *SUMMARY_COLUMNS
    )


def user_summaries(selected_lots: DataFrame, favourite_lists: DataFrame) -> DataFrame:
    """Summarise each user's favourite saleyards, or the whole market if they have none.

    Users are joined to band totals rather than lots. Market totals are computed once under a null
    saleyard key, so a user without favourites costs no more than any other.
    """
    group_cols = ["saleyard", "weight_range"]
    totals = selected_lots.groupingSets(
        [group_cols, ["weight_range"]], *group_cols
    ).agg(*lot_total_aggs())
    user_saleyards = favourite_lists.select(
        "user_name", F.explode_outer(F.array_distinct("saleyards")).alias("saleyard")
    )
    summaries = summarise_totals(
        join_on(user_saleyards, totals, ["saleyard"]), ["user_name"]
    )
    return summaries.select("user_name", *SUMMARY_COLUMNS)


def price_cube(selected_lots: DataFrame) -> DataFrame:
    """Compute averages for all 16 grouping sets of the labels; a null label marks a subtotal.

    Lots are pre-aggregated by all four labels, so the cube's 16x expansion applies only to totals.
    """
    base_totals = selected_lots.groupBy(*LABELS).agg(*lot_total_aggs())
    subtotals = base_totals.cube(*LABELS).agg(*rollup_total_aggs())
    return subtotals.select(*LABELS, "lot_count", "heads", *averages_from_totals())
