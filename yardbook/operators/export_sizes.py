"""Compute the selection and export sizes for every request in a table.

Requests with the same four label lists share one *filter*, regardless of their date windows. Each
filter is aggregated to three counts per day, and each request then sums the days in its window.

Distinct report counts are not additive, so a market-wide filter has to scan every saleyard's
reports. Such filters are therefore batched into *bundles* of 64, with one bitmask bit per filter,
and are joined only to the cells whose labels they select. A filter on specific saleyards gets its
own bundle.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.operators.joins import join_on, sharded_join
from yardbook.operators.ordered import number_rows
from yardbook.operators.requests import (
    SELECTED_BANDS,
    explode_choices,
    in_window,
    aggregate_lot_cells,
    partial_answers,
    lots_in_longest_window,
    request_selections,
)
from yardbook.operators.selection import LABEL_LISTS
from yardbook.schema import REPORT_KEY, STOCK_LABELS
from yardbook.session import run_concurrently
from yardbook.storage import materialize

_MASK_BITS = 64
_LIST_COLUMNS = list(LABEL_LISTS.values())
_COUNT_COLUMNS = ("selected_lots", "reports_used", "export_lots")


def _distinct_filters(selections: DataFrame) -> DataFrame:
    """Return the distinct filters with their longest window, ``bundle`` and ``bit``.

    Market-wide bundles are numbered from 0 upwards, and the others from -1 downwards.
    """
    is_market_wide = F.col("saleyards").isNull()
    distinct = selections.groupBy(_LIST_COLUMNS).agg(
        F.min("request_id").alias("request_id"), F.min("after").alias("after")
    )
    numbered = number_rows(
        distinct.withColumn("named", ~is_market_wide), "n", ["named", "request_id"]
    )
    index = F.col("n") - 1
    return numbered.withColumns(
        {
            "bundle": F.when(is_market_wide, F.floor(index / _MASK_BITS)).otherwise(
                -F.col("n")
            ),
            "bit": F.when(is_market_wide, index % _MASK_BITS).otherwise(0).cast("int"),
        }
    ).drop("named", "n")


def _merge_masks(df: DataFrame, *key: str, name: str = "mask") -> DataFrame:
    return df.groupBy("bundle", *key).agg(F.bit_or("mask").alias(name))


def _label_masks(filters: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the bitmask of matching filters for each bundle and combination of stock labels.

    Each combination is expanded to all its wildcard patterns, which allows an equi-join.
    """
    wildcard_patterns = [
        F.array(
            *(
                F.when(F.lit(is_fixed), F.col(label))
                for label, is_fixed in zip(STOCK_LABELS, flags)
            )
        )
        for flags in product((True, False), repeat=len(STOCK_LABELS))
    ]
    cell_patterns = (
        cells.select(*STOCK_LABELS)
        .distinct()
        .withColumn("way", F.explode(F.array(*wildcard_patterns)))
    )
    for label in STOCK_LABELS:
        filters = filters.withColumn(label, explode_choices(F.col(LABEL_LISTS[label])))
    filter_patterns = filters.select(
        "bundle",
        F.array(*STOCK_LABELS).alias("way"),
        F.expr("shiftleft(1L, bit)").alias("mask"),
    )
    return _merge_masks(join_on(filter_patterns, cell_patterns, ["way"]), *STOCK_LABELS)


def _exported_reports(reports: DataFrame, cells: DataFrame) -> DataFrame:
    """Return report sizes and masks, dated by how far back a window must reach to export them.

    A filter exports a report if it selects something on that date and at that saleyard. The window
    must then include both the report's date and the saleyard's latest selected date.
    """
    latest_first = Window.partitionBy("bundle", "saleyard").orderBy(
        F.desc("report_date")
    )
    later_mask = F.bit_or("mask").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    last_match_mask = F.col("mask").bitwiseAND(
        F.bitwise_not(F.coalesce(later_mask, F.lit(0)))
    )
    latest_matches = reports.select(
        "bundle",
        "saleyard",
        F.col("report_date").alias("latest"),
        last_match_mask.alias("by_saleyard"),
    )
    sizes = cells.groupBy(*REPORT_KEY).agg(F.sum("lot_count").alias("lot_count"))
    joined = sharded_join(
        materialize(latest_matches.filter("by_saleyard != 0")),
        sizes,
        ["saleyard"],
        "bundle",
    )
    date_masks = _merge_masks(reports, "report_date", name="by_date")
    return join_on(joined, date_masks, ["bundle", "report_date"]).withColumns(
        {
            "mask": F.col("by_saleyard").bitwiseAND(F.col("by_date")),
            "report_date": F.least("report_date", "latest"),
        }
    )


def _daily_counts(
    selected: DataFrame, reports: DataFrame, exported: DataFrame
) -> DataFrame:
    """Collect the three daily counts per bundle and bit into an array with one entry per day."""

    def project_counts(df: DataFrame, count: Column, name: str) -> DataFrame:
        counts = (
            (count if column == name else F.lit(0)).alias(column)
            for column in _COUNT_COLUMNS
        )
        return df.select("bundle", "mask", "report_date", *counts)

    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    last_bit = F.when(F.col("bundle") >= 0, _MASK_BITS - 1).otherwise(0)
    return (
        project_counts(selected, F.col("lot_count"), "selected_lots")
        .union(project_counts(reports, F.lit(1), "reports_used"))
        .union(project_counts(exported, F.col("lot_count"), "export_lots"))
        .groupBy("bundle", "mask", "report_date")
        .agg(*sums)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), last_bit)))
        .filter(F.bit_get("mask", "bit") == 1)
        .groupBy("bundle", "bit", "report_date")
        .agg(*sums)
        .groupBy("bundle", "bit")
        .agg(F.collect_list(F.struct("report_date", *_COUNT_COLUMNS)).alias("days"))
    )


def _sum_in_window(count: str) -> Column:
    days_in_window = F.filter("days", lambda day: day["report_date"] > F.col("after"))
    return F.aggregate(
        days_in_window[count], F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )


def request_export_sizes(lots: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the selected lots, selected reports and exported lots for each request."""
    spark = lots.sparkSession
    selections = request_selections(requests)
    daily_cells = aggregate_lot_cells(
        lots_in_longest_window(lots, selections), "report_date"
    )
    filters, cells = run_concurrently(
        spark,
        lambda: materialize(_distinct_filters(selections)),
        lambda: materialize(
            daily_cells.select(*REPORT_KEY, *STOCK_LABELS, "lot_count")
        ),
    )
    market_cells = cells.filter("saleyard IS NULL")
    saleyard_cells = cells.filter("saleyard IS NOT NULL")
    masks, saleyard_matches = run_concurrently(
        spark,
        lambda: materialize(_label_masks(filters.filter("bundle >= 0"), market_cells)),
        lambda: materialize(
            partial_answers(
                filters.filter("bundle < 0"),
                saleyard_cells,
                "report_date",
                SELECTED_BANDS,
            )
            .filter(in_window())
            .groupBy("bundle", *REPORT_KEY)
            .agg(
                F.sum("lot_count").alias("lot_count"),
                F.lit(1).cast("bigint").alias("mask"),
            )
        ),
    )

    def match_filters(candidates: DataFrame) -> DataFrame:
        return saleyard_matches.union(
            join_on(candidates, masks, STOCK_LABELS).select(saleyard_matches.columns)
        )

    reports = materialize(_merge_masks(match_filters(saleyard_cells), *REPORT_KEY))
    daily_counts = _daily_counts(
        match_filters(market_cells), reports, _exported_reports(reports, saleyard_cells)
    )
    filter_counts = filters.select("bundle", "bit", *_LIST_COLUMNS).join(
        daily_counts, ["bundle", "bit"]
    )
    selected, used, exported = map(_sum_in_window, _COUNT_COLUMNS)
    exported = F.when(F.col("all_filters"), selected).otherwise(exported)
    counts = (
        count.alias(name)
        for count, name in zip((selected, used, exported), _COUNT_COLUMNS)
    )
    return (
        join_on(selections, filter_counts, _LIST_COLUMNS, "left")
        .select("request_id", *counts)
        .fillna(0)
    )
