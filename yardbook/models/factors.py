"""Decompose prices into category, weight range, week and saleyard factors."""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.storage import materialize

_MARKET_DIMENSIONS = ["category", "weight_range", "week"]
_FACTOR_COLUMNS = {dimension: f"{dimension}_factor" for dimension in _MARKET_DIMENSIONS}


def _market_factor(without: str | None = None) -> Column:
    return reduce(
        mul,
        (
            F.col(_FACTOR_COLUMNS[name])
            for name in _MARKET_DIMENSIONS
            if name != without
        ),
    )


def _sum_aggs(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _fit_market(
    cells: DataFrame, saleyards: DataFrame | None, market: DataFrame | None
) -> DataFrame:
    """Update the category, weight range and week factors in turn. All are initialised to 1.

    Saleyard factors are fixed during this step, so they are aggregated out first. The three
    updates then run on one row per category, weight range and week.
    """
    if saleyards is None:
        initial_factors = {
            factor_col: F.lit(1.0) for factor_col in _FACTOR_COLUMNS.values()
        }
        totals = cells.groupBy(_MARKET_DIMENSIONS).agg(*_sum_aggs("heads", "paid"))
        totals = totals.withColumns(initial_factors | {"base": F.col("heads")})
    else:
        weighted_heads = F.sum(F.col("heads") * F.col("factor")).alias("base")
        totals = (
            cells.join(saleyards.select("saleyard", "factor"), "saleyard")
            .groupBy(_MARKET_DIMENSIONS)
            .agg(*_sum_aggs("heads", "paid"), weighted_heads)
            .join(
                market.select(*_MARKET_DIMENSIONS, *_FACTOR_COLUMNS.values()),
                _MARKET_DIMENSIONS,
            )
        )
    for dimension, factor_col in _FACTOR_COLUMNS.items():
        window = Window.partitionBy(dimension)
        unscaled_total = F.sum(F.col("base") * _market_factor(without=dimension)).over(
            window
        )
        totals = totals.withColumn(
            factor_col, F.sum("paid").over(window) / unscaled_total
        )
    return totals


def _fit_saleyards(cells: DataFrame, market: DataFrame) -> DataFrame:
    prices = market.select(*_MARKET_DIMENSIONS, _market_factor().alias("price"))
    factor = F.sum("paid") / F.sum(F.col("heads") * F.col("price"))
    by_saleyard = cells.join(prices, _MARKET_DIMENSIONS).groupBy("saleyard")
    return by_saleyard.agg(*_sum_aggs("heads"), factor.alias("factor"))


def price_factors(lots: DataFrame, num_iterations: int = 5) -> DataFrame:
    """Fit each lot's price as a product of four factors using iterative proportional fitting.

    Each iteration updates the category, weight range, week and saleyard factors in that order, so
    that each group's fitted total matches its total paid. An iteration takes two passes over the
    pre-aggregated cells.
    """
    if num_iterations < 1:
        raise ValueError("Fitting needs at least one sweep")
    paid = F.sum(F.col("head_count") * F.col("avg_lwt_ckg")).alias("paid")
    cells = materialize(
        lots.groupBy(*_MARKET_DIMENSIONS, "saleyard").agg(
            F.sum("head_count").alias("heads"), paid
        )
    )
    market = saleyards = None
    for _ in range(num_iterations):
        market = materialize(_fit_market(cells, saleyards, market))
        saleyards = materialize(_fit_saleyards(cells, market))

    def build_struct(dimension: str, factor_col: str) -> Column:
        value = F.col(dimension).cast("string").alias("value")
        name = F.lit(dimension).alias("dimension")
        factor = F.col(factor_col).alias("factor")
        return F.struct(name, value, "heads", factor)

    return (
        market.select(
            F.inline(
                F.array(*(build_struct(*names) for names in _FACTOR_COLUMNS.items()))
            )
        )
        .groupBy("dimension", "value")
        .agg(*_sum_aggs("heads"), F.max("factor").alias("factor"))
        .unionByName(
            saleyards.select(F.inline(F.array(build_struct("saleyard", "factor"))))
        )
    )
