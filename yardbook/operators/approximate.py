"""Approximate aggregations over the full history using sketches and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.dates import month_start
from yardbook.functions.numbers import is_positive
from yardbook.operators.lots import clean_labels
from yardbook.schema import REPORT_KEY

# The relative rank error is at most 1/1000.
_QUANTILE_ACCURACY = 1_000
# Distinct counts are exact up to 2**14, with a standard error of 0.8% above that.
_SKETCH_BITS = 14
_HASH_RANGE = 2**53


def approx_price_percentiles(priced: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per category and weight band."""
    quantiles = {"p05_ckg": 0.05, "p50_ckg": 0.5, "p95_ckg": 0.95}
    estimates = F.percentile_approx(
        "avg_lwt_ckg", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        priced.groupBy("category", "weight_range")
        .agg(F.count("*").alias("lot_count"), estimates.alias("found"))
        .withColumns(
            {name: F.col("found")[index] for index, name in enumerate(quantiles)}
        )
        .drop("found")
    )


def approx_report_counts(lots: DataFrame) -> DataFrame:
    """Estimate distinct report and saleyard counts per category and month.

    Category totals have a null month and merge the monthly sketches instead of rescanning the lots.
    A theta sketch retains the smallest hashes, so it is unaffected by row order or duplicates.
    """
    hashes = {"reports": F.xxhash64(*REPORT_KEY), "saleyards": F.xxhash64("saleyard")}
    sketches = (
        F.theta_sketch_agg(key, _SKETCH_BITS).alias(name)
        for name, key in hashes.items()
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in hashes
    )
    group_keys = ["category", "report_month"]
    return (
        clean_labels(lots.filter(F.col("report_date").isNotNull()))
        .groupBy("category", month_start("report_date").alias("report_month"))
        .agg(F.count("*").alias("lot_count"), *sketches)
        .groupingSets([group_keys, ["category"]], *group_keys)
        .agg(F.sum("lot_count").alias("lot_count"), *estimates)
    )


def sampled_band_prices(
    lots: DataFrame, fraction: float = 0.1, min_lots_to_sample: int = 300, seed: int = 0
) -> DataFrame:
    """Estimate each band's price per head from a deterministic sample, using small bands in full.

    Lots with the same band, head count and price are interchangeable, so sampling operates on their
    count: it is multiplied by ``fraction`` and rounded up or down by a hash. Every lot has the same
    inclusion probability, duplicates are not included or excluded as a block, and the sample is
    independent of row order and partitioning.
    """
    heads = F.col("head_count")
    price = F.col("avg_price_head")
    group_keys = ["weight_range", "head_count", "avg_price_head"]
    uniform = (
        F.pmod(F.xxhash64(F.lit(seed), *group_keys), F.lit(_HASH_RANGE)) / _HASH_RANGE
    )
    lot_count = F.col("count")
    sample_count = F.col("drawn")

    def sum_over_sample(value: Column) -> Column:
        is_small = F.sum(lot_count) < min_lots_to_sample
        return F.when(is_small, F.sum(lot_count * value)).otherwise(
            F.sum(sample_count * value)
        )

    estimate = F.try_divide(sum_over_sample(heads * price), sum_over_sample(heads))
    return (
        clean_labels(lots.filter(is_positive(heads) & is_positive(price)))
        .groupBy(group_keys)
        .count()
        .withColumn("drawn", F.floor(lot_count * fraction + uniform))
        .groupBy("weight_range")
        .agg(
            F.sum(lot_count).alias("lot_count"),
            sum_over_sample(F.lit(1)).alias("sampled_lots"),
            estimate.alias("estimated_price_per_head"),
        )
    )
