"""Price time series over ``priced_lots``. Prices are head-weighted averages in cents per kg.

Each operator first aggregates lots to one row per series and period, so window and array sizes are
bounded by the number of periods rather than the number of lots.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.metrics import heads_and_price_aggs
from yardbook.schema import LABELS


def weekly_prices(priced: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Aggregate ``heads`` and ``price_ckg`` per series and week, for weeks with sales."""
    return priced.groupBy(*series_key, "week").agg(*heads_and_price_aggs())


def weekly_price_changes(priced: DataFrame) -> DataFrame:
    """Compute week-over-week and year-over-year market price ratios per category and band.

    A ratio is null if there was no sale exactly 1 or 52 weeks earlier, respectively.
    """
    series_window = Window.partitionBy("category", "weight_range").orderBy(
        F.unix_date("week")
    )

    def price_ratio(lag_days: int) -> Column:
        prior_price = F.max("price_ckg").over(
            series_window.rangeBetween(-lag_days, -lag_days)
        )
        return F.try_divide("price_ckg", prior_price)

    weekly = weekly_prices(priced, ["category", "weight_range"])
    return weekly.withColumns(
        {"week_ratio": price_ratio(7), "year_ratio": price_ratio(364)}
    )


def filled_weekly_prices(
    priced: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forward-fill weekly prices per saleyard and band, from the first sale to ``end_date``.

    A week without a sale has zero heads and the price from its ``quoted_week``.
    """
    series_key = ["saleyard", "weight_range"]
    next_quoted_week = F.lead("quoted_week").over(
        Window.partitionBy(series_key).orderBy("quoted_week")
    )
    heads = F.when(F.col("week") == F.col("quoted_week"), F.col("heads")).otherwise(0.0)
    return (
        weekly_prices(
            priced.filter(F.col("report_date").between(start_date, end_date)),
            series_key,
        )
        .withColumnRenamed("week", "quoted_week")
        .withColumn(
            "valid_until", F.coalesce(F.date_sub(next_quoted_week, 1), F.lit(end_date))
        )
        .withColumn("days_valid", F.datediff("valid_until", "quoted_week"))
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), "days_valid", F.lit(7))))
        .withColumn("week", F.date_add("quoted_week", F.col("days_on")))
        .select(*series_key, "week", heads.alias("heads"), "quoted_week", "price_ckg")
    )


def change_since_previous_sale(priced: DataFrame) -> DataFrame:
    """Compare each sale's heads and price to the previous sale with the same four labels."""
    sale_window = Window.partitionBy(*LABELS).orderBy("report_date")
    changes = {
        "previous_date": F.lag("report_date").over(sale_window),
        "head_difference": F.col("heads") - F.lag("heads").over(sale_window),
        "price_ratio": F.try_divide("price_ckg", F.lag("price_ckg").over(sale_window)),
    }
    return (
        priced.groupBy(*LABELS, "report_date")
        .agg(*heads_and_price_aggs())
        .withColumns(changes)
    )


def smoothed_weekly_prices(priced: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Apply exponential smoothing to weekly prices per saleyard and band.

    ``alpha`` is the weight of the latest price. Weeks without a sale are skipped and cause no decay.
    """

    def append_smoothed(acc: Column, price: Column) -> Column:
        level = alpha * price + (1 - alpha) * F.try_element_at(acc, F.lit(-1))
        return F.array_append(acc, F.coalesce(level, price))

    series_key = ["saleyard", "weight_range"]
    smoothed = F.aggregate(
        "price_ckg", F.array().cast("array<double>"), append_smoothed
    )
    return (
        weekly_prices(priced, series_key)
        .groupBy(series_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("week", "price_ckg"))).alias("quotes")
        )
        .select(*series_key, "quotes.week", "quotes.price_ckg")
        .withColumn("smoothed_ckg", smoothed)
        .select(
            *series_key, F.inline(F.arrays_zip("week", "price_ckg", "smoothed_ckg"))
        )
    )


def chained_price_index(priced: DataFrame) -> DataFrame:
    """Compute a weekly chained Laspeyres index per category, starting at 100.

    Each ``link`` values the head counts of the category's previous week at current prices, using
    only saleyards and bands with sales in both weeks. Changes in sales mix don't affect the index.
    """
    item_key = ["category", "saleyard", "weight_range"]
    item_window = Window.partitionBy(item_key).orderBy("week")
    previous_sale = F.lag(F.struct("week", "heads", "price_ckg")).over(item_window)
    # Aggregate items by the week of their previous sale. Only the latest of those base weeks can
    # match the category's previous week.
    latest_base = (
        weekly_prices(priced, item_key)
        .withColumn("then", previous_sale)
        .groupBy("category", "week", F.col("then.week").alias("base_week"))
        .agg(
            F.count("*").alias("items"),
            F.sum(F.col("then.heads") * F.col("price_ckg")).alias("value_now"),
            F.sum(F.col("then.heads") * F.col("then.price_ckg")).alias("value_then"),
        )
        .groupBy("category", "week")
        .agg(
            F.max(F.struct("base_week", "items", "value_now", "value_then")).alias(
                "latest"
            )
        )
        .select("category", "week", "latest.*")
    )
    category_window = Window.partitionBy("category").orderBy("week")
    is_matched = F.col("base_week") == F.lag("week").over(category_window)
    links = latest_base.select(
        "category",
        "week",
        F.when(is_matched, F.col("items")).otherwise(0).alias("matched_items"),
        F.when(is_matched, F.try_divide("value_now", "value_then"))
        .otherwise(1.0)
        .alias("link"),
    )
    return links.withColumn(
        "price_index", 100 * F.product("link").over(category_window)
    )
