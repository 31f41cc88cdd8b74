"""Sketches, samples and models over the price history and user favourites."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yardbook.models import factors, followers, prices, segments, weights
from yardbook.operators import approximate
from yardbook.operators.lots import priced_lots
from yardbook.sources.tables import read_table

# Start of the holdout period (a Monday). Prices from this date on are excluded from training.
PREDICT_FROM = date(2025, 3, 17)


def _read_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lots")


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per category and band using a quantile sketch."""
    return approximate.approx_price_percentiles(
        priced_lots(_read_lots(spark, data_dir))
    )


def approx_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct report and saleyard counts per category, by month and overall."""
    return approximate.approx_report_counts(_read_lots(spark, data_dir))


def sampled_band_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each band's price per head from a reproducible ten percent sample."""
    return approximate.sampled_band_prices(_read_lots(spark, data_dir))


def price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose prices into category, band, week and saleyard factors."""
    return factors.price_factors(priced_lots(_read_lots(spark, data_dir)))


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier sales and return predicted and actual prices for the last month."""
    return prices.price_later_sales(
        priced_lots(_read_lots(spark, data_dir)), PREDICT_FROM
    )


def impute_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a price per kg for lots priced only per head, and for held-out validation lots."""
    return prices.impute_missing_prices(_read_lots(spark, data_dir))


def infer_weight_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a weight band for lots missing one, and for held-out validation lots."""
    return weights.infer_weight_bands(_read_lots(spark, data_dir))


def forecast_weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual prices per saleyard and category."""
    return prices.forecast_weekly_prices(
        priced_lots(_read_lots(spark, data_dir)), PREDICT_FROM
    )


def saleyard_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster saleyards into five segments by the mix of stock they sell."""
    return segments.saleyard_segments(_read_lots(spark, data_dir))


def saleyard_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group saleyards into local markets by co-occurrence in user favourites."""
    return followers.saleyard_circuits(read_table(spark, data_dir, "favourites"))


def recommend_saleyards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five saleyards per user and evaluate them against a held-out favourite."""
    return followers.recommend_saleyards(read_table(spark, data_dir, "favourites"))
