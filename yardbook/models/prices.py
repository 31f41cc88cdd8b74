"""Predict, impute and forecast the price per kg with ``PriceEffects``.

Results include the actual price where it is known and was excluded from training, so model error
can be measured on each run. Results are empty when there is no training data.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.functions.dates import week_start
from yardbook.functions.metrics import heads_and_price_aggs
from yardbook.models.effects import MARKET_TERMS, PriceEffects
from yardbook.models.holdout import role
from yardbook.models.weights import typical_weights
from yardbook.operators.joins import join_on
from yardbook.operators.lots import clean_lots
from yardbook.operators.series import weekly_prices
from yardbook.schema import REPORT_KEY, STOCK_LABELS
from yardbook.storage import materialize


def _predict(model: PriceEffects | None, df: DataFrame, output_col: str) -> DataFrame:
    if model is None:
        return df.limit(0).withColumn(output_col, F.lit(None).cast("double"))
    return model.predict(df, output_col)


def price_later_sales(priced: DataFrame, from_day: date) -> DataFrame:
    """Train on lots before ``from_day`` and predict remaining sales from labels and date only."""
    model = PriceEffects.fit(priced.filter(F.col("report_date") < from_day))
    sales = (
        priced.filter(F.col("report_date") >= from_day)
        .groupBy(*REPORT_KEY, *STOCK_LABELS, "week")
        .agg(*heads_and_price_aggs())
        .withColumnRenamed("price_ckg", "actual_ckg")
    )
    return _predict(model, sales, "predicted_ckg").drop("week", "heads")


def impute_missing_prices(lots: DataFrame) -> DataFrame:
    """Impute the price per kg for lots sold only by the head, and for holdout lots for validation.

    Combines two estimates: the market price of similar stock at that saleyard that week, and the
    lot's price per head divided by its band's median weight. Each is weighted by its inverse
    variance on the training lots.
    """
    price_per_kg = F.col("avg_lwt_ckg")
    sold_lots = (
        clean_lots(lots)
        .filter("report_date IS NOT NULL AND head_count > 0 AND avg_price_head > 0")
        .withColumn("week", week_start("report_date"))
        .withColumn("role", role(missing=price_per_kg.isNull() | (price_per_kg <= 0)))
    )
    training = sold_lots.filter(F.col("role").isNull())
    model = PriceEffects.fit(training)
    output_cols = [*REPORT_KEY, *STOCK_LABELS, "head_count", "avg_price_head", "role"]
    known_price = F.when(F.col("role") == "check", price_per_kg).alias("known_ckg")
    to_predict = sold_lots.filter(F.col("role").isNotNull()).select(
        *output_cols, known_price, "week"
    )

    log_by_market = F.log("market_ckg")
    log_by_weight = F.log(100 * F.col("avg_price_head")) - F.col("log_weight")
    market_variance = model.error_variance() if model else 0.0
    blend_factor = market_variance / (market_variance + F.col("weight_variance"))
    estimate = F.exp(
        log_by_market
        + F.coalesce(blend_factor * (log_by_weight - log_by_market), F.lit(0.0))
    )
    weights = materialize(typical_weights(training))
    joined = join_on(
        _predict(model, to_predict, "market_ckg"), weights, ["weight_range"], "left"
    )
    return joined.select(*output_cols, "known_ckg", estimate.alias("estimated_ckg"))


def forecast_weekly_prices(
    priced: DataFrame, first_week: date, weeks: int = 4, fewest_weeks: int = 4
) -> DataFrame:
    """Forecast weekly prices per saleyard and category, alongside the last and actual prices.

    ``first_week`` must be a Monday. A single week's price mostly reflects the mix of animals sold,
    so the forecast instead multiplies the category's recent market-wide level by the series'
    typical ratio to that level.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"A forecast starts on a Monday, which {first_week} is not")
    series_keys = ["saleyard", "category"]
    weekly = materialize(weekly_prices(priced, series_keys))
    history = weekly.filter(F.col("week") < first_week)
    terms = [term for term in MARKET_TERMS if set(term) <= {"category", "week"}]
    model = PriceEffects.fit(
        history.withColumnRenamed("price_ckg", "avg_lwt_ckg"), terms
    )
    forecast_weeks = [first_week + timedelta(weeks=offset) for offset in range(weeks)]
    actuals = weekly.filter(F.col("week").isin(forecast_weeks))
    to_predict = (
        history.groupBy(series_keys)
        .agg(
            F.count("*").alias("weeks"), F.max_by("price_ckg", "week").alias("last_ckg")
        )
        .filter(F.col("weeks") >= fewest_weeks)
        .withColumn("week", F.explode(F.lit(forecast_weeks)))
        .join(actuals, [*series_keys, "week"], "left")
        .select(
            *series_keys, "week", F.col("price_ckg").alias("actual_ckg"), "last_ckg"
        )
    )
    return _predict(model, to_predict, "forecast_ckg")
