"""Estimate animal weights per weight band from prices rather than from band labels.

A lot's implied weight is its price per head divided by its price per kg. Training lots are counted
per band in fixed log-weight bins, so both models stay small regardless of input size.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.text import MISSING_LABEL
from yardbook.models.holdout import role
from yardbook.operators.lots import clean_lots

# Bins cover 1 kg to 20 tonnes in 0.5% increments.
_BIN_WIDTH = 0.005
_MAX_BIN = math.ceil(math.log(20_000) / _BIN_WIDTH)
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def _weight_bin() -> Column:
    log_weight = math.log(100) + F.log("avg_price_head") - F.log("avg_lwt_ckg")
    return F.least(
        F.greatest(F.floor(log_weight / _BIN_WIDTH), F.lit(0)), F.lit(_MAX_BIN)
    )


def _count_by_weight(training: DataFrame) -> DataFrame:
    return training.groupBy("weight_range", _weight_bin().alias("step")).count()


def typical_weights(training: DataFrame, min_lots: int = 10) -> DataFrame:
    """Return the median ``log_weight`` and a robust ``weight_variance`` per band.

    Bands with fewer than ``min_lots`` lots are excluded.
    """
    band_window = Window.partitionBy("weight_range")
    cdf = F.sum("count").over(band_window.orderBy("step")) / F.sum("count").over(
        band_window
    )

    def quantile(probability: float) -> Column:
        return (
            F.min(F.when(F.col("share") >= probability, F.col("step"))) + 0.5
        ) * _BIN_WIDTH

    stddev = (quantile(0.75) - quantile(0.25) + _BIN_WIDTH) / _NORMAL_IQR
    return (
        _count_by_weight(training)
        .withColumns({"share": cdf, "lots": F.sum("count").over(band_window)})
        .filter(F.col("lots") >= min_lots)
        .groupBy("weight_range")
        .agg(quantile(0.5).alias("log_weight"), (stddev**2).alias("weight_variance"))
    )


def _modal_band_per_bin(training: DataFrame) -> DataFrame:
    """Return the most frequent band per bin, filling empty bins from the nearest non-empty one.

    The unpartitioned window holds at most one row per bin, regardless of the number of lots.
    """
    modal_band = F.min(F.struct(-F.col("count"), "weight_range"))["weight_range"]
    window = Window.orderBy("step")
    bin_index = F.col("step")
    first_bin = F.coalesce(
        F.floor((F.lag(bin_index).over(window) + bin_index) / 2) + 1, F.lit(0)
    )
    last_bin = F.coalesce(
        F.floor((bin_index + F.lead(bin_index).over(window)) / 2), F.lit(_MAX_BIN)
    )
    return (
        _count_by_weight(training)
        .groupBy("step")
        .agg(modal_band.alias("predicted_range"))
        .withColumn("nearest_to", F.sequence(first_bin, last_bin))
        .select(F.explode("nearest_to").alias("step"), "predicted_range")
    )


def infer_weight_bands(lots: DataFrame) -> DataFrame:
    """Predict the weight band for lots missing one, and for holdout lots for validation."""
    price_cols = ["avg_lwt_ckg", "avg_price_head"]
    valid_lots = (
        clean_lots(lots)
        .filter("report_date IS NOT NULL AND avg_lwt_ckg > 0 AND avg_price_head > 0")
        .select(
            "saleyard",
            "report_date",
            "category",
            "weight_range",
            "sale_prefix",
            *price_cols,
        )
        .withColumn("role", role(missing=F.col("weight_range").isin(MISSING_LABEL, "")))
    )
    # The lookup has one row per bin (about 2,000), so it is always safe to broadcast.
    band_lookup = F.broadcast(
        _modal_band_per_bin(valid_lots.filter(F.col("role").isNull()))
    )
    to_predict = valid_lots.filter(F.col("role").isNotNull()).withColumn(
        "step", _weight_bin()
    )
    return to_predict.join(band_lookup, "step").drop("step")
