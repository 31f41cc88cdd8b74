"""Compare saleyards and buyer types across the market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.dates import month_start, week_start
from yardbook.functions.metrics import heads_and_price_aggs, total
from yardbook.functions.numbers import is_positive
from yardbook.operators.lots import clean_labels
from yardbook.storage import materialize

# Lots are comparable when they match on these columns.
PEER_GROUP_KEY = ["category", "weight_range", "week"]


def saleyard_premiums(priced_lots: DataFrame) -> DataFrame:
    """Compute each saleyard's monthly price ratio to weekly peer group prices; 1 is par."""
    market_prices = (
        priced_lots.groupBy(PEER_GROUP_KEY).agg(*heads_and_price_aggs()).drop("heads")
    )
    heads = F.col("head_count")
    ratio = F.try_divide(
        F.sum(heads * F.col("avg_lwt_ckg")), F.sum(heads * F.col("price_ckg"))
    )
    return (
        priced_lots.join(materialize(market_prices), PEER_GROUP_KEY)
        .groupBy("saleyard", month_start("report_date").alias("report_month"))
        .agg(F.sum(heads).alias("heads"), ratio.alias("premium_ratio"))
    )


def top_saleyards(priced_lots: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the highest-priced saleyards per category and weight band, breaking ties by name.

    Prices are ranked at eight decimals, so that summation order cannot break a tie. Spark applies
    the rank limit before the shuffle, so a window receives at most ``top_n`` rows from each task.
    """
    stock_key = ["category", "weight_range"]
    by_price_desc = Window.partitionBy(stock_key).orderBy(
        F.round("price_ckg", 8).desc(), "saleyard"
    )
    return (
        priced_lots.groupBy(*stock_key, "saleyard")
        .agg(*heads_and_price_aggs())
        .withColumn("rank", F.row_number().over(by_price_desc))
        .select(*stock_key, "rank", "saleyard", "heads", "price_ckg")
        .filter(F.col("rank") <= top_n)
    )


def sale_prefix_shares(lots: DataFrame) -> DataFrame:
    """Compute each buyer type's weekly share of a category's head count and dollar value."""
    heads = F.col("head_count")
    price = F.col("avg_price_head")
    by_week_category = Window.partitionBy("week", "category")
    return (
        clean_labels(lots.filter(F.col("report_date").isNotNull() & is_positive(heads)))
        .groupBy(week_start("report_date").alias("week"), "category", "sale_prefix")
        .agg(
            F.sum(heads).alias("heads"),
            total(F.when(is_positive(price), heads * price)).alias("dollars"),
        )
        .withColumn(
            "head_share", F.col("heads") / F.sum("heads").over(by_week_category)
        )
        .withColumn(
            "dollar_share",
            F.try_divide("dollars", F.sum("dollars").over(by_week_category)),
        )
    )
