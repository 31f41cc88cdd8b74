"""Summaries, trends, filter options and exports, for a single selection or a batch of them."""

from pyspark.sql import DataFrame, SparkSession

from yardbook.functions.metrics import METRICS
from yardbook.jobs.dashboard import export_selection, run_dashboard
from yardbook.operators import (
    export_sizes,
    facets,
    provenance,
    requests,
    summary,
    trend,
)
from yardbook.operators.favourites import (
    favourite_lists,
    get_user_favourites,
    ranked_favourites,
)
from yardbook.operators.selection import Selection, select_lots
from yardbook.plans import AS_OF, HOUSE_USER
from yardbook.sources.tables import read_favourites, read_table, table_path
from yardbook.storage import scratch_folder

# Maps each weight band in the standard price chart to its column name, lightest first.
CHART_COLUMNS = {
    "0-200": "band_0_200",
    "200-280": "band_200_280",
    "280-330": "band_280_330",
    "330-400": "band_330_400",
    "400-520": "band_400_520",
    "520-750": "band_520_750",
    "750-1000": "band_750_1000",
    "1000+": "band_1000_plus",
    "nan": "band_nan",
}
HEAVY_BULLOCKS = Selection(
    AS_OF,
    30,
    categories=("Bullock",),
    weight_ranges=("520-750", "750-1000"),
    sale_prefixes=("Processor",),
)


def _read_selected_lots(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    return select_lots(read_table(spark, data_dir, "lots"), selection)


def _read_lots_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "lots"), read_table(
        spark, data_dir, "dashboard_requests"
    )


def weight_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market's 180-day head-weighted liveweight and prices, per band and overall."""
    return summary.band_summary(
        _read_selected_lots(spark, data_dir, Selection(AS_OF, 180))
    )


def weight_band_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 60-day summary for steers, heifers and cows, formatted for display."""
    selection = Selection(AS_OF, 60, categories=("Steer", "Heifer", "Cow"))
    return summary.display_summary(
        summary.band_summary(_read_selected_lots(spark, data_dir, selection))
    )


def filtered_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 90 days of mid-weight or unbanded steers and heifers sold to feeders and restockers."""
    selection = Selection(
        AS_OF,
        90,
        categories=("Steer", "Heifer"),
        weight_ranges=("280-330", "330-400", "nan"),
        sale_prefixes=("Feeder", "Restocker"),
    )
    return _read_selected_lots(spark, data_dir, selection)


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all three metrics per calendar week and band for the whole market."""
    return trend.weekly_trend(read_table(spark, data_dir, "lots"), metrics=METRICS)


def trend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the weekly price per head to one column per standard band, for charting."""
    weekly = trend.weekly_trend(read_table(spark, data_dir, "lots"))
    return trend.trend_matrix(weekly, columns=CHART_COLUMNS)


def rolling_7_day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day averages per band and sale date."""
    return trend.rolling_average(read_table(spark, data_dir, "lots"), days=7)


def reports_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source report dates per saleyard for the last 60 days of steers and heifers."""
    selection = Selection(AS_OF, 60, categories=("Steer", "Heifer"))
    return provenance.reports_used(_read_selected_lots(spark, data_dir, selection))


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each filter's options with three saleyards, two categories and two bands selected."""
    selection = Selection(
        AS_OF,
        30,
        saleyards=("Marrowick Central", "Tolvenna", "Ondarrick"),
        categories=("Steer", "Cow"),
        weight_ranges=("330-400", "400-520"),
    )
    options = facets.filter_options(read_table(spark, data_dir, "lots"), selection)
    return options.select("facet", "value", "position")


def user_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's favourite saleyards as a ranked list."""
    return ranked_favourites(read_favourites(spark, table_path(data_dir, "favourites")))


def saleyard_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the default user's saleyard options: those with lots this week, plus their favourites."""
    favourites = get_user_favourites(
        read_table(spark, data_dir, "favourites"), HOUSE_USER
    )
    lots = read_table(spark, data_dir, "lots")
    options = facets.filter_options(
        lots, Selection(AS_OF), favourites, facets=["saleyard"]
    )
    return options.drop("facet").withColumnRenamed("value", "saleyard")


def favourite_focus_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day summary for each of the default user's favourite saleyards."""
    favourites = get_user_favourites(
        read_table(spark, data_dir, "favourites"), HOUSE_USER
    )
    lots = read_table(spark, data_dir, "lots")
    return summary.focus_summaries(lots, Selection(AS_OF, 30), favourites)


def favourite_focus_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly trends for each of the default user's favourite saleyards."""
    favourites = get_user_favourites(
        read_table(spark, data_dir, "favourites"), HOUSE_USER
    )
    return trend.focus_trends(read_table(spark, data_dir, "lots"), favourites, METRICS)


def user_default_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's default summary: their favourites over the last seven days."""
    favourites_by_user = favourite_lists(read_table(spark, data_dir, "favourites"))
    return summary.user_summaries(
        _read_selected_lots(spark, data_dir, Selection(AS_OF)), favourites_by_user
    )


def saleyard_window_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every saleyard over each of the five trailing windows."""
    return summary.window_summaries(read_table(spark, data_dir, "lots"), AS_OF)


def price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 180-day averages for every combination of the four labels, with all subtotals."""
    return summary.price_cube(
        _read_selected_lots(spark, data_dir, Selection(AS_OF, 180))
    )


def request_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight-band summary for each logged dashboard request."""
    return requests.request_summaries(*_read_lots_and_requests(spark, data_dir))


def request_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly trends for each logged dashboard request."""
    return requests.request_trends(*_read_lots_and_requests(spark, data_dir))


def request_facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cascading filter options for each logged dashboard request."""
    return requests.request_facet_options(*_read_lots_and_requests(spark, data_dir))


def request_export_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lots and reports each logged request selects, and the lots it would export."""
    return export_sizes.request_export_sizes(*_read_lots_and_requests(spark, data_dir))


def dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full default dashboard for ``HOUSE_USER`` and return its summary."""
    dashboard = run_dashboard(
        spark,
        history=table_path(data_dir, "lots"),
        favourites=table_path(data_dir, "favourites"),
        out=scratch_folder(spark, "dashboard"),
        user=HOUSE_USER,
        selection=Selection(AS_OF),
    )
    return dashboard.export.summary


def export_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 30 days of heavy bullocks bought by processors and return the exported sheets."""
    history_path = table_path(data_dir, "lots")
    output_dir = scratch_folder(spark, "export")
    return export_selection(spark, history_path, output_dir, HEAVY_BULLOCKS).by_category


def export_selected_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export as in ``export_bundle``, but apply all filters so sheets contain only selected lots."""
    history_path = table_path(data_dir, "lots")
    output_dir = scratch_folder(spark, "export")
    return export_selection(
        spark, history_path, output_dir, HEAVY_BULLOCKS, all_filters=True
    ).by_category
