"""A multiplicative model of price per kg, with stock, market level and saleyard effects.

The log price is a sum of *effects*, one for each level of a few column groupings (terms). Each is
the mean residual after the preceding terms, shrunk towards zero for groups with few lots. Unseen
levels have zero effect, so predictions always fall back to coarser terms.

Fitting takes two passes over the lots. Effects are kept as DataFrames and joined at prediction
time, so the model scales to any number of saleyards.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.operators.joins import join_on
from yardbook.storage import materialize

Term = tuple[str, ...]

MARKET_TERMS: tuple[Term, ...] = (
    ("category",),
    ("category", "weight_range"),
    ("sale_prefix",),
    ("week",),
    ("week", "category"),
)
SALEYARD_TERMS: tuple[Term, ...] = (("saleyard",), ("saleyard", "category"))

# Shrinkage pseudo-count: each effect is fitted as if this many extra lots had zero residual.
PRIOR_LOTS = 3.0
# Clip log-price residuals from the market model to this magnitude to limit the impact of typos.
MAX_RESIDUAL = 0.5
# Half-life of the exponential decay that weights past weeks when forecasting future ones.
HALF_LIFE_DAYS = 14


def _effect_column_name(term: Term) -> str:
    return "effect_" + "_".join(term)


def _fit_effects(cells: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Add an effect column per term, subtracting each from ``residual`` in turn.

    ``cells`` must have a ``lots`` count and a mean ``residual``.
    """
    for term in terms:
        window = Window.partitionBy(*term)
        residual_sum = F.sum(F.col("lots") * F.col("residual")).over(window)
        smoothed_count = F.sum("lots").over(window) + PRIOR_LOTS
        cells = cells.withColumn(
            _effect_column_name(term), residual_sum / smoothed_count
        )
        cells = cells.withColumn(
            "residual", F.col("residual") - F.col(_effect_column_name(term))
        )
    return cells


@dataclass(frozen=True)
class PriceEffects:
    """A fitted model. ``market`` and ``saleyards`` are aggregates with an effect column per term."""

    level: float
    last_week: Column
    market_terms: Sequence[Term]
    market: DataFrame
    saleyards: DataFrame

    @classmethod
    def fit(
        cls, lots: DataFrame, market_terms: Sequence[Term] = MARKET_TERMS
    ) -> Self | None:
        """Fit ``avg_lwt_ckg`` on the output of ``priced_lots``. Return None if it is empty."""
        log_price = F.log("avg_lwt_ckg")
        group_cols = sorted({name for term in market_terms for name in term})
        cells = materialize(
            lots.groupBy(group_cols).agg(
                F.count("*").alias("lots"), F.avg(log_price).alias("mean")
            )
        )
        global_mean = F.sum(F.col("lots") * F.col("mean")) / F.sum("lots")
        intercept, last_week = cells.agg(
            global_mean, F.max(F.unix_date("week"))
        ).first()
        if intercept is None:
            return None
        centred = cells.withColumn("residual", F.col("mean") - intercept)
        market = materialize(_fit_effects(centred, market_terms))
        expected = market.select(
            *group_cols, (F.col("mean") - F.col("residual")).alias("expected")
        )
        raw_residual = log_price - F.col("expected")
        residual = F.greatest(
            F.least(raw_residual, F.lit(MAX_RESIDUAL)), F.lit(-MAX_RESIDUAL)
        )
        by_saleyard = (
            lots.join(expected, group_cols)
            .groupBy(*SALEYARD_TERMS[-1])
            .agg(
                F.count("*").alias("lots"),
                F.avg(residual).alias("residual"),
                F.var_pop(residual).alias("variance"),
            )
        )
        saleyards = materialize(_fit_effects(by_saleyard, SALEYARD_TERMS))
        return cls(
            intercept,
            F.date_from_unix_date(F.lit(last_week)),
            market_terms,
            market,
            saleyards,
        )

    def error_variance(self) -> float:
        """Return the mean squared error of the log price on the training lots."""
        squared_error = F.col("lots") * (F.col("variance") + F.col("residual") ** 2)
        return self.saleyards.agg(F.sum(squared_error) / F.sum("lots")).first()[0]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted price in cents per kg to rows with cleaned labels and a ``week``.

        Weeks after the training period use the recency-weighted market level.
        """
        seen_week = F.when(F.col("week") <= self.last_week, F.col("week"))
        joined = df.withColumn("seen_week", seen_week)
        log_price = F.lit(self.level)
        for cells, terms in (
            (self.market, self.market_terms),
            (self.saleyards, SALEYARD_TERMS),
        ):
            for term in terms:
                effects = self._effect_table(cells, term)
                joined = join_on(joined, effects, effects.columns[:-1], "left")
                log_price += F.coalesce(_effect_column_name(term), F.lit(0.0))
        return joined.select(*df.columns, F.exp(log_price).alias(output_col))

    def _effect_table(self, cells: DataFrame, term: Term) -> DataFrame:
        """Build a term's effect lookup table. Weekly terms include a forecast under a null week."""
        effect = F.col(_effect_column_name(term))
        if "week" not in term:
            return cells.groupBy(*term).agg(
                F.max(effect).alias(_effect_column_name(term))
            )
        half_lives = F.least(
            F.datediff(self.last_week, "week") / HALF_LIFE_DAYS, F.lit(100)
        )
        weight = F.col("lots") * F.pow(0.5, half_lives)
        non_week_cols = [name for name in term if name != "week"]
        return (
            cells.groupingSets([list(term), non_week_cols], *term)
            .agg(
                (F.sum(weight * effect) / F.sum(weight)).alias(
                    _effect_column_name(term)
                )
            )
            .withColumnRenamed("week", "seen_week")
        )
