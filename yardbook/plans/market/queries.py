"""Market-wide price series, distributions and comparisons."""

from pyspark.sql import DataFrame, SparkSession

from yardbook.operators import market, series, spread
from yardbook.operators.lots import priced_lots
from yardbook.operators.selection import Selection
from yardbook.operators.trend import TREND_START
from yardbook.plans import AS_OF
from yardbook.sources.tables import read_table


def _read_priced_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced_lots(read_table(spark, data_dir, "lots"))


def weekly_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week and year-over-year price ratios per category and band."""
    return series.weekly_price_changes(_read_priced_lots(spark, data_dir))


def weekly_prices_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly prices per saleyard and band, forward-filling weeks without a sale."""
    return series.filled_weekly_prices(
        _read_priced_lots(spark, data_dir), TREND_START, AS_OF
    )


def change_since_previous_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare heads and price to the previous sale of the same stock type at the same saleyard."""
    return series.change_since_previous_sale(_read_priced_lots(spark, data_dir))


def smoothed_weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponentially smoothed weekly prices per saleyard and band."""
    return series.smoothed_weekly_prices(_read_priced_lots(spark, data_dir))


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly price index per category, controlling for saleyard and band mix."""
    return series.chained_price_index(_read_priced_lots(spark, data_dir))


def saleyard_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saleyard's monthly premium or discount to the market for comparable stock."""
    return market.saleyard_premiums(_read_priced_lots(spark, data_dir))


def top_saleyards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five saleyards by price per category and band over the last 30 days."""
    return market.top_saleyards(
        _read_priced_lots(spark, data_dir).filter(Selection(AS_OF, 30).in_window())
    )


def sale_prefix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer type's share of heads and dollar value per category and week."""
    return market.sale_prefix_shares(read_table(spark, data_dir, "lots"))


def weighted_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-weighted price quartiles per month, category and band."""
    return spread.weighted_quartiles(_read_priced_lots(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers among comparable lots in the same week, e.g. misplaced decimal points."""
    return spread.price_outliers(_read_priced_lots(spark, data_dir))
