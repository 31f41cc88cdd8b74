"""The three averages weighted by head count, defined once as ratios of additive totals.

Totals can be summed in any order and in multiple stages, so every operator can partially aggregate
lots before the shuffle.

A lot with a null price adds nothing to that price's total, but its head count stays in the
denominator. It therefore lowers the average, and a group with no prices averages 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each average to its numerator column. The denominator is always the total head count.
METRIC_TOTALS = {
    "avg_liveweight_kg": "kilograms",
    "avg_price_per_kg": "per_kg_dollars",
    "avg_price_per_head": "dollars",
}
METRICS = tuple(METRIC_TOTALS)
TOTALS = ("lot_count", "heads", *METRIC_TOTALS.values())


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def lot_total_aggs() -> list[Column]:
    """Return aggregates that compute the ``TOTALS`` columns from lots with finite measures."""
    heads = F.col("head_count")
    cents = F.col("avg_lwt_ckg")
    dollars = F.col("avg_price_head")
    return [
        F.count("*").alias("lot_count"),
        total(heads).alias("heads"),
        (total(heads * F.try_divide(dollars, cents)) * 100).alias("kilograms"),
        (total(heads * cents) / 100).alias("per_kg_dollars"),
        total(heads * dollars).alias("dollars"),
    ]


def rollup_total_aggs() -> list[Column]:
    """Return aggregates that roll up the ``TOTALS`` columns to a coarser grain."""
    return [F.sum(name).alias(name) for name in TOTALS]


def mean(metric: str) -> Column:
    """Compute one weighted average from ``TOTALS``, or null if the total head count is 0."""
    return F.try_divide(F.col(METRIC_TOTALS[metric]), F.col("heads"))


def averages_from_totals() -> list[Column]:
    """Compute all three weighted averages from ``TOTALS``, using 0 if the total head count is 0."""
    return [F.coalesce(mean(metric), F.lit(0.0)).alias(metric) for metric in METRICS]


def heads_and_price_aggs() -> list[Column]:
    """Return aggregates for the total ``heads`` and head-weighted ``price_ckg`` of priced lots."""
    total_heads = F.sum("head_count")
    weighted_price_sum = F.sum(F.col("head_count") * F.col("avg_lwt_ckg"))
    return [
        total_heads.alias("heads"),
        (weighted_price_sum / total_heads).alias("price_ckg"),
    ]
