"""Jobs that publish a user's dashboard and export a selection."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yardbook.operators.facets import filter_options
from yardbook.operators.favourites import get_user_favourites
from yardbook.operators.provenance import export_rows, reports_used
from yardbook.operators.selection import Selection, select_lots
from yardbook.operators.summary import band_summary, display_summary
from yardbook.operators.trend import (
    DEFAULT_METRIC,
    TREND_START,
    trend_matrix,
    weekly_trend,
)
from yardbook.session import run_concurrently
from yardbook.sources.csv_files import write_display_csv
from yardbook.sources.editions import publish
from yardbook.sources.history import read_lots
from yardbook.sources.sheets import read_sheets, write_sheets
from yardbook.sources.tables import read_favourites


@dataclass(frozen=True)
class Export:
    """The three export datasets, read back from their output paths."""

    summary: DataFrame
    all_data: DataFrame
    by_category: DataFrame


@dataclass(frozen=True)
class Dashboard:
    """A user's selection and its dashboard datasets, read back from their output paths."""

    selection: Selection
    export: Export
    options: DataFrame
    trend: DataFrame
    reports_used: DataFrame


def export_selection(
    spark: SparkSession,
    history: str,
    out: str,
    selection: Selection,
    all_filters: bool = False,
    display: bool = False,
) -> Export:
    """Write the ``summary``, ``all_data`` and ``by_category`` datasets for a selection.

    By default, the exported rows include every lot with the same saleyard and date as a selected
    lot. Set ``all_filters`` to export only the selected lots. Set ``display`` to also write the
    formatted summary as CSV to ``summary_display``.
    """
    lots_df = read_lots(spark, history, since=selection.first_day)

    def write_rows() -> DataFrame:
        all_data_df = publish(
            export_rows(lots_df, selection, all_filters), f"{out}/all_data"
        )
        write_sheets(all_data_df, f"{out}/by_category")
        return all_data_df

    summary_df, all_data_df = run_concurrently(
        spark,
        lambda: publish(
            band_summary(select_lots(lots_df, selection)), f"{out}/summary"
        ),
        write_rows,
    )
    if display:
        display_df = (
            display_summary(summary_df, headings=True)
            .orderBy("position")
            .drop("position")
        )
        write_display_csv(display_df, f"{out}/summary_display")
    return Export(summary_df, all_data_df, read_sheets(spark, f"{out}/by_category"))


def run_dashboard(
    spark: SparkSession,
    history: str,
    favourites: str,
    out: str,
    user: str,
    selection: Selection,
    *,
    metrics: Sequence[str] = (DEFAULT_METRIC,),
    trend_start: date = TREND_START,
    all_filters: bool = False,
    whole_market: bool = False,
    display: bool = False,
) -> Dashboard:
    """Write a user's filter ``options``, export, weekly ``trend`` and ``reports_used``.

    A selection with no saleyards defaults to the user's favourites, if any, unless ``whole_market``
    is set. The trend ignores the selected date range, so it is available even if that has no lots.
    Set ``display`` to also write CSV files for the formatted summary and each metric's chart. Charts
    are written to ``chart_<metric>``, with one row per week and one column per weight band.
    """
    favourite_saleyards = get_user_favourites(read_favourites(spark, favourites), user)
    if not selection.saleyards and not whole_market:
        selection = selection.at(*favourite_saleyards)
    recent_lots_df = read_lots(spark, history, since=selection.first_day)
    trend_df = weekly_trend(
        read_lots(spark, history, trend_start), selection, metrics, trend_start
    )
    reports_df = reports_used(select_lots(recent_lots_df, selection))
    outputs = run_concurrently(
        spark,
        lambda: export_selection(spark, history, out, selection, all_filters, display),
        lambda: publish(
            filter_options(recent_lots_df, selection, favourite_saleyards),
            f"{out}/options",
        ),
        lambda: publish(trend_df.orderBy("week", "weight_range"), f"{out}/trend"),
        lambda: publish(reports_df.orderBy("saleyard"), f"{out}/reports_used"),
    )
    dashboard = Dashboard(selection, *outputs)
    if display:
        for metric in metrics:
            write_display_csv(
                trend_matrix(dashboard.trend, metric), f"{out}/chart_{metric}"
            )
    return dashboard
