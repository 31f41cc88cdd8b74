"""Exact price quantiles and outlier detection.

To avoid sorting lots, they are counted per group and distinct price, and a histogram of the counts
locates the bin containing each quantile. Only the distinct prices in that bin, which are within
about one percent of each other, are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.dates import month_start
from yardbook.operators.joins import join_on
from yardbook.operators.market import PEER_GROUP_KEY
from yardbook.schema import REPORT_KEY, STOCK_LABELS
from yardbook.storage import materialize

_PRICE_COLUMN = "avg_lwt_ckg"
# Log-scale bins, each one percent wider than the last. About 71,000 cover all finite doubles.
_BIN_GROWTH = 0.01


def _find_quantile_bins(
    binned: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the quantile bins with their cumulative (``through``) and group (``whole``) weights."""
    group_window = Window.partitionBy(*group_cols)

    def contains_quantile(probability: Column) -> Column:
        preceding_weight = F.col("before")
        target_weight = probability * F.col("whole")
        return (preceding_weight.isNull() | (preceding_weight < target_weight)) & (
            F.col("through") >= target_weight
        )

    return (
        binned.groupBy(*group_cols, "bin")
        .agg(F.sum(F.sum("weight")).over(group_window.orderBy("bin")).alias("through"))
        .withColumn("before", F.lag("through").over(group_window.orderBy("bin")))
        .withColumn("whole", F.max("through").over(group_window))
        .filter(F.exists(F.lit(list(probabilities)), contains_quantile))
        .drop("before")
    )


def _quantiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute weighted quantiles and the total weight (``whole``) per group.

    Each quantile is the lowest value whose cumulative weight reaches the given fraction of the
    total. Values must be non-negative.
    """
    binned = counts.withColumn("bin", F.floor(F.log1p(value_col) / _BIN_GROWTH))
    quantile_bins = _find_quantile_bins(
        binned, group_cols, list(probabilities.values())
    )
    descending_window = Window.partitionBy(*group_cols, "bin").orderBy(
        F.desc(value_col)
    )
    weight_above = F.sum("weight").over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    quantile_aggs = (
        F.min(
            F.when(F.col("so_far") >= probability * F.col("whole"), F.col(value_col))
        ).alias(name)
        for name, probability in probabilities.items()
    )
    # Subtract from the bin's cumulative weight so its top value meets the target despite rounding.
    return (
        join_on(binned, quantile_bins, [*group_cols, "bin"])
        .withColumn("so_far", F.col("through") - F.coalesce(weight_above, F.lit(0)))
        .groupBy(*group_cols, "whole")
        .agg(*quantile_aggs)
    )


def weighted_quartiles(priced: DataFrame) -> DataFrame:
    """Compute head-weighted price quartiles per month, category and band, without interpolation."""
    group_cols = ["report_month", "category", "weight_range"]
    probabilities = {"q1_ckg": 0.25, "median_ckg": 0.5, "q3_ckg": 0.75}
    counts = (
        priced.withColumn("report_month", month_start("report_date"))
        .groupBy(*group_cols, _PRICE_COLUMN)
        .agg(F.sum("head_count").alias("weight"))
    )
    return _quantiles(
        counts, group_cols, _PRICE_COLUMN, probabilities
    ).withColumnRenamed("whole", "heads")


def price_outliers(priced: DataFrame, deviations: float = 6.0) -> DataFrame:
    """Return lots more than ``deviations`` median absolute deviations (MAD) from the peer median.

    Both medians are unweighted and use the lower middle value. Peer groups with a MAD of zero
    produce no outliers.
    """
    abs_deviation = F.abs(F.col(_PRICE_COLUMN) - F.col("median_ckg"))
    counts = materialize(
        priced.groupBy(*PEER_GROUP_KEY, _PRICE_COLUMN).agg(F.count("*").alias("weight"))
    )
    medians = materialize(
        _quantiles(counts, PEER_GROUP_KEY, _PRICE_COLUMN, {"median_ckg": 0.5}).drop(
            "whole"
        )
    )
    with_deviation = join_on(counts, medians, PEER_GROUP_KEY).withColumn(
        "distance", abs_deviation
    )
    peer_mad = _quantiles(
        with_deviation,
        [*PEER_GROUP_KEY, "median_ckg"],
        "distance",
        {"deviation_ckg": 0.5},
    )
    return (
        priced.join(
            materialize(peer_mad.filter(F.col("deviation_ckg") > 0)), PEER_GROUP_KEY
        )
        .filter(abs_deviation > deviations * F.col("deviation_ckg"))
        .select(
            *REPORT_KEY,
            *STOCK_LABELS,
            "head_count",
            _PRICE_COLUMN,
            "median_ckg",
            "deviation_ckg"
        )
    )
