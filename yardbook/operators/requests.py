"""Batch evaluation of a table of dashboard selections.

Requests are never joined directly to lots. Lots are pre-aggregated into *cells*, one per saleyard,
period and combination of stock labels, so a saleyard's cell count is bounded by date and label
cardinality. Market-wide cells have a null saleyard. Each request is then equi-joined only to the
cells of the saleyards it specifies, or to the market-wide cells if it specifies none.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.dates import utc_day
from yardbook.functions.metrics import (
    METRICS,
    TOTALS,
    lot_total_aggs,
    mean,
    rollup_total_aggs,
)
from yardbook.operators.joins import join_on, sharded_join
from yardbook.operators.lots import clean_lots
from yardbook.operators.selection import LABEL_LISTS
from yardbook.operators.summary import SUMMARY_COLUMNS, summarise_totals
from yardbook.operators.trend import TREND_START, trend_lots
from yardbook.schema import STOCK_LABELS
from yardbook.storage import materialize

# Above this many requests for a saleyard, subtotals are cheaper than filtering cells per request.
BUSY_REQUESTS = 512

# Maps each label to group by to the labels whose filters apply to it.
Facets = Mapping[str, Sequence[str]]
SELECTED_BANDS: Facets = {"weight_range": STOCK_LABELS}
FILTER_OPTIONS: Facets = {
    label: STOCK_LABELS[:index] for index, label in enumerate(STOCK_LABELS)
}


def request_selections(requests: DataFrame) -> DataFrame:
    """Normalize each request's filter lists and add ``after``, the day before its window starts.

    An empty list becomes null, meaning no filter. A list of only nulls becomes empty and matches
    nothing.
    """
    filters = {
        name: F.when(
            F.size(name) > 0, F.sort_array(F.array_distinct(F.array_compact(name)))
        )
        for name in LABEL_LISTS.values()
    }
    focus = F.col("focus_saleyard")
    filters["saleyards"] = F.when(focus.isNotNull(), F.array(focus)).otherwise(
        filters["saleyards"]
    )
    return requests.select(
        "request_id",
        "metrics",
        "all_filters",
        F.date_sub(utc_day("requested_at"), F.col("window_days")).alias("after"),
        *(filter_values.alias(name) for name, filter_values in filters.items()),
    )


def matches_label_filters(labels: Sequence[str]) -> Column:
    """Check whether a cell matches a request's filters for the given labels."""
    predicate = F.lit(True)
    for label in labels:
        filter_values = F.col(LABEL_LISTS[label])
        predicate &= filter_values.isNull() | F.array_contains(
            filter_values, F.col(label)
        )
    return predicate


def in_window() -> Column:
    """Check whether a daily cell falls within a request's date window."""
    return F.col("report_date") > F.col("after")


def explode_choices(filter_values: Column) -> Column:
    """Explode a filter list. A null list (no filter) yields a single null as a wildcard."""
    return F.explode(F.coalesce(filter_values, F.array(F.lit(None).cast("string"))))


def explode_saleyards(selections: DataFrame) -> DataFrame:
    """Return one row per request and requested ``saleyard``; null means the whole market."""
    return selections.withColumn("saleyard", explode_choices(F.col("saleyards"))).drop(
        "saleyards"
    )


def lots_in_longest_window(lots: DataFrame, selections: DataFrame) -> DataFrame:
    """Return cleaned lots in the longest window. A literal bound lets the scan skip older files."""
    earliest = selections.agg(F.min(F.unix_date("after"))).first()[0]
    lower_bound = F.date_from_unix_date(F.lit(earliest).cast("int"))
    return clean_lots(lots.filter(F.col("report_date") > lower_bound))


def aggregate_lot_cells(lots: DataFrame, period_col: str) -> DataFrame:
    """Aggregate cleaned lots into per-saleyard and market-wide cells."""
    market_key = [period_col, *STOCK_LABELS]
    saleyard_key = ["saleyard", *market_key]
    return lots.groupingSets([saleyard_key, market_key], *saleyard_key).agg(
        *lot_total_aggs()
    )


def _match_cells(requests: DataFrame, cells: DataFrame, facets: Facets) -> DataFrame:
    """Join cells to requests on saleyard, then apply each facet's label filters."""
    joined = join_on(cells, requests, ["saleyard"])
    values = {
        facet: F.when(matches_label_filters(labels), F.col(facet))
        for facet, labels in facets.items()
    }
    id_cols = [name for name in joined.columns if name not in STOCK_LABELS]
    unpivoted = joined.withColumns(values).unpivot(
        id_cols, list(facets), "facet", "value"
    )
    return unpivoted.filter(F.col("value").isNotNull())


def _look_up_subtotals(
    requests: DataFrame, cells: DataFrame, period_col: str, facets: Facets
) -> DataFrame:
    """Subtotal the cells for every subset of filter labels, and look up only the requested ones."""

    def build_grouping(facet: str, subset: Sequence[str]) -> Column:
        labels = (
            F.when(F.lit(name in subset), F.col(name)).alias(name)
            for name in STOCK_LABELS
        )
        return F.struct(
            F.lit(facet).alias("facet"), F.col(facet).alias("value"), *labels
        )

    groupings = (
        build_grouping(facet, subset)
        for facet, labels in facets.items()
        for size in range(len(labels) + 1)
        for subset in combinations(labels, size)
    )
    join_key = ["saleyard", "facet", *STOCK_LABELS]
    total_cols = [name for name in TOTALS if name in cells.columns]
    subtotals = (
        cells.select("saleyard", period_col, *total_cols, F.inline(F.array(*groupings)))
        .groupBy(*join_key, period_col, "value")
        .agg(*(F.sum(name).alias(name) for name in total_cols))
    )
    lookups = requests.withColumn("facet", F.explode(F.lit(list(facets))))
    for label in STOCK_LABELS:
        filter_applies = F.col("facet").isin(
            [facet for facet in facets if label in facets[facet]]
        )
        filter_values = F.when(filter_applies, F.col(LABEL_LISTS[label]))
        lookups = lookups.withColumn(label, explode_choices(filter_values))
    return sharded_join(lookups, subtotals, join_key, "request_id").drop(*STOCK_LABELS)


def partial_answers(
    selections: DataFrame, cells: DataFrame, period_col: str, facets: Facets
) -> DataFrame:
    """Return partial totals per request, saleyard, period, ``facet`` and ``value``.

    Date windows are not applied. Most saleyards have few requests, which are joined directly to
    their cells. For a hot saleyard that join would explode, so its requests look up subtotals.
    """
    requests = explode_saleyards(selections)
    hot_keys = materialize(
        requests.groupBy("saleyard").count().filter(F.col("count") > BUSY_REQUESTS)
    )
    if hot_keys.isEmpty():
        return _match_cells(requests, cells, facets)
    direct_matches = _match_cells(
        join_on(requests, hot_keys, ["saleyard"], "left_anti"), cells, facets
    )
    hot_requests = join_on(requests, hot_keys, ["saleyard"], "left_semi")
    hot_cells = join_on(cells, hot_keys, ["saleyard"], "left_semi")
    return direct_matches.unionByName(
        _look_up_subtotals(hot_requests, hot_cells, period_col, facets)
    )


def _partial_results_in_window(
    lots: DataFrame, requests: DataFrame, facets: Facets
) -> DataFrame:
    selections = request_selections(requests)
    cells = aggregate_lot_cells(lots_in_longest_window(lots, selections), "report_date")
    return partial_answers(selections, cells, "report_date", facets).filter(in_window())


def request_summaries(lots: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the weight-band summary for each request that matches at least one lot."""
    partial_totals = _partial_results_in_window(lots, requests, SELECTED_BANDS)
    band = F.col("value").alias("weight_range")
    band_totals = partial_totals.groupBy("request_id", band).agg(*rollup_total_aggs())
    return summarise_totals(band_totals, ["request_id"]).select(
        "request_id", *SUMMARY_COLUMNS
    )


def request_trends(
    lots: DataFrame, requests: DataFrame, since: date = TREND_START
) -> DataFrame:
    """Return the weekly trend of each request's metrics, ignoring its date window.

    A week and band with a total head count of 0 produces no rows.
    """
    selections = (
        request_selections(requests)
        .filter(F.arrays_overlap("metrics", F.lit(list(METRICS))))
        .withColumns(
            {metric: F.array_contains("metrics", metric) for metric in METRICS}
        )
    )
    cells = aggregate_lot_cells(trend_lots(lots, since=since), "week")
    return (
        partial_answers(selections, cells, "week", SELECTED_BANDS)
        .groupBy("request_id", "week", F.col("value").alias("weight_range"), *METRICS)
        .agg(*rollup_total_aggs())
        .withColumns(
            {metric: F.when(F.col(metric), mean(metric)) for metric in METRICS}
        )
        .unpivot(
            ["request_id", "week", "weight_range"], list(METRICS), "metric", "value"
        )
        .filter(F.col("value").isNotNull())
    )


def request_facet_options(lots: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's options for the three stock filters, with a lot count per value."""
    position = F.row_number().over(
        Window.partitionBy("request_id", "facet").orderBy("value")
    )
    return (
        _partial_results_in_window(lots, requests, FILTER_OPTIONS)
        .groupBy("request_id", "facet", "value")
        .agg(F.sum("lot_count").alias("lot_count"))
        .select("request_id", "facet", "value", position.alias("position"), "lot_count")
    )
