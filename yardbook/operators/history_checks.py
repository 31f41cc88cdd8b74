"""Data quality checks on the stored history: invalid lots, missing sales and mismatched copies."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.metrics import (
    METRIC_TOTALS,
    METRICS,
    lot_total_aggs,
    mean,
    total,
)
from yardbook.functions.text import clean_label, strip
from yardbook.operators.lots import clean_labels, nullify_non_finite
from yardbook.operators.ranges import merge_duplicate_rows
from yardbook.schema import LOT_COLUMNS, REPORT_KEY, STOCK_LABELS


def _is_null_or_non_positive(name: str) -> Column:
    return F.col(name).isNull() | (F.col(name) <= 0)


def _is_blank(name: str) -> Column:
    return F.col(name).isNull() | (strip(F.col(name)) == "")


def _is_avg_out_of_range(suffix: str) -> Column:
    return ~F.col(f"avg_{suffix}").between(
        F.col(f"min_{suffix}"), F.col(f"max_{suffix}")
    )


def quality_audit(lots: DataFrame) -> DataFrame:
    """Count, per saleyard, the lots that would distort the averages or be excluded from them."""
    checks = {
        "undated": F.col("report_date").isNull(),
        "unlabelled": reduce(or_, map(_is_blank, STOCK_LABELS)),
        "bad_heads": _is_null_or_non_positive("head_count"),
        "unpriced": _is_null_or_non_positive("avg_lwt_ckg")
        | _is_null_or_non_positive("avg_price_head"),
        "out_of_range": _is_avg_out_of_range("lwt_ckg")
        | _is_avg_out_of_range("price_head"),
    }
    copies = F.col("copies")
    counted = nullify_non_finite(lots).select(*LOT_COLUMNS, F.lit(1).alias("copies"))
    return (
        merge_duplicate_rows(counted, REPORT_KEY, "copies")
        .groupBy(clean_label(F.col("saleyard")).alias("saleyard"))
        .agg(
            F.sum(copies).alias("lot_count"),
            F.sum(copies - 1).alias("surplus_copies"),
            *(
                F.sum(F.when(failed, copies).otherwise(0)).alias(name)
                for name, failed in checks.items()
            ),
        )
    )


def unpriced_head_bias(selected_lots: DataFrame) -> DataFrame:
    """Measure how much unpriced heads lower the summary average, per weight band and metric.

    ``published`` is the summary's average. ``priced_only`` excludes the ``unpriced_heads``, whose
    price is missing or 0, and is null if there are no priced heads.
    """
    heads = F.col("head_count")
    has_kg_price = F.col("avg_lwt_ckg") != 0
    has_head_price = F.col("avg_price_head") != 0
    is_priced = dict(
        zip(METRICS, (has_kg_price & has_head_price, has_kg_price, has_head_price))
    )
    priced_head_aggs = (
        total(F.when(condition, heads)).alias(metric)
        for metric, condition in is_priced.items()
    )

    def build_metric_struct(metric: str) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            (F.col("heads") - F.col(metric)).alias("unpriced_heads"),
            F.coalesce(mean(metric), F.lit(0.0)).alias("published"),
            F.try_divide(METRIC_TOTALS[metric], metric).alias("priced_only"),
        )

    band_totals = selected_lots.groupBy("weight_range").agg(
        *lot_total_aggs(), *priced_head_aggs
    )
    return band_totals.select(
        "weight_range", "heads", F.inline(F.array(*map(build_metric_struct, METRICS)))
    )


def reconcile_copies(csv_lots: DataFrame, history: DataFrame) -> DataFrame:
    """Count each report's distinct lots in both copies or only one, and add a match ``status``."""
    sources = [
        nullify_non_finite(lots).select(*LOT_COLUMNS, F.lit(from_csv).alias("from_csv"))
        for lots, from_csv in ((csv_lots, True), (history, False))
    ]
    in_csv = F.col("in_csv")
    in_history = F.col("in_history")
    in_both = F.col("in_both")
    only_csv = F.col("only_csv")
    only_history = F.col("only_history")
    status = (
        F.when(in_both + only_history == 0, "csv_only")
        .when(in_both + only_csv == 0, "history_only")
        .when(only_csv + only_history == 0, "same")
        .otherwise("different")
    )
    return (
        sources[0]
        .unionByName(sources[1])
        .dropna(subset=list(REPORT_KEY))
        .groupBy(*LOT_COLUMNS)
        .agg(
            F.max("from_csv").alias("in_csv"),
            F.max(~F.col("from_csv")).alias("in_history"),
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.count_if(in_csv & in_history).alias("in_both"),
            F.count_if(~in_history).alias("only_csv"),
            F.count_if(~in_csv).alias("only_history"),
        )
        .withColumn("status", status)
    )


def sale_gaps(lots: DataFrame, median_multiplier: int = 2) -> DataFrame:
    """Find gaps between a saleyard's reports of at least ``median_multiplier`` times its median.

    The window functions run over distinct report dates, so at most one row per saleyard and day.
    """
    by_saleyard = Window.partitionBy("saleyard")
    shortest_first = by_saleyard.orderBy("gap_days")
    in_upper_half = F.col("share") >= 0.5
    return (
        clean_labels(lots.filter(F.col("report_date").isNotNull()))
        .select("saleyard", F.col("report_date").alias("before_date"))
        .distinct()
        .withColumn(
            "after_date", F.lag("before_date").over(by_saleyard.orderBy("before_date"))
        )
        .filter(F.col("after_date").isNotNull())
        .withColumn("gap_days", F.datediff("before_date", "after_date"))
        .withColumn("share", F.cume_dist().over(shortest_first))
        .withColumn(
            "usual_days",
            F.min(F.when(in_upper_half, F.col("gap_days"))).over(by_saleyard),
        )
        .filter(F.col("gap_days") >= median_multiplier * F.col("usual_days"))
        .select("saleyard", "after_date", "before_date", "gap_days", "usual_days")
    )
