"""Tests comparing sketches with exact results, and models with brute force and held-out data."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import write_tables
from tests.builders import lot, lots_table, table
from tests.comparison import assert_rows, connect_duckdb
from yardbook.models import followers, prices, segments, weights
from yardbook.operators import approximate
from yardbook.operators.lots import priced_lots
from yardbook.plans.estimates import queries
from yardbook.plans.estimates.queries import PREDICT_FROM
from yardbook.plans.statements import load_statement
from yardbook.schema import favourites_schema
from yardbook.sources.tables import read_table

CUTOFF_DATE = pd.Timestamp(PREDICT_FROM)


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(name, data_dir):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_statement(name)).df()


def assert_valid_prices(values):
    assert len(values) and np.isfinite(values).all() and (values > 0).all()


def median_baseline_error(train, test, actual):
    medians = train.groupby("category").avg_lwt_ckg.median()
    return (
        (test.category.map(medians).fillna(train.avg_lwt_ckg.median()) - actual)
        .abs()
        .median()
    )


def is_held_out(lots):
    return lots.report_date.dt.day.isin([10, 20, 30])


def test_percentile_rank_error_is_within_one_percent(spark, tables):
    groups = dict(
        iter(
            run_reference_sql("priced_lots", tables).groupby(
                ["category", "weight_range"]
            )
        )
    )
    actual = queries.approx_price_percentiles(spark, tables).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row.category, row.weight_range].avg_lwt_ckg
        assert row.lot_count == len(values)
        for quantile, estimate in (
            (0.05, row.p05_ckg),
            (0.5, row.p50_ckg),
            (0.95, row.p95_ckg),
        ):
            assert estimate in values.values
            assert (values < estimate).mean() <= quantile + 0.01
            assert (values <= estimate).mean() >= quantile - 0.01


def test_small_report_counts_are_exact(spark, tables):
    lots = run_reference_sql("clean_lots", tables).dropna(subset="report_date")
    lots["month"] = lots.report_date.dt.date.map(lambda day: day.replace(day=1))

    def get_counts(df):
        return (
            len(df),
            len(df.groupby(["saleyard", "report_date"])),
            df.saleyard.nunique(),
        )

    monthly = [
        (*key, *get_counts(df)) for key, df in lots.groupby(["category", "month"])
    ]
    overall = [
        (category, None, *get_counts(df)) for category, df in lots.groupby("category")
    ]
    assert_rows(queries.approx_report_counts(spark, tables), monthly + overall)


def test_large_report_counts_are_within_tolerance_and_ignore_duplicates(spark):
    ids = F.explode(F.sequence(F.lit(1), F.lit(90_000)))
    exploded_df = lots_table(spark, [lot()]).withColumn("n", ids)
    lots = exploded_df.withColumn("saleyard", F.col("n").cast("string"))
    counts = approximate.approx_report_counts(lots).drop("lot_count")
    assert all(abs(row.reports / 90_000 - 1) < 0.05 for row in counts.collect())
    counts_with_duplicates = approximate.approx_report_counts(
        lots.union(lots).repartition(7)
    )
    assert_rows(counts_with_duplicates.drop("lot_count"), counts)


def test_sampled_prices_are_within_sampling_error(spark, tables):
    lots = run_reference_sql("clean_lots", tables).query(
        "head_count > 0 and avg_price_head > 0"
    )
    actual = {
        row.weight_range: row
        for row in queries.sampled_band_prices(spark, tables).collect()
    }
    assert set(actual) == set(lots.weight_range)
    for band, group in lots.groupby("weight_range"):
        _, count, sample_size, estimate = actual[band]
        exact_mean = np.average(group.avg_price_head, weights=group.head_count)
        assert count == len(group)
        if count < 300:
            assert (sample_size, estimate) == (count, pytest.approx(exact_mean))
        else:
            residual_norm = np.linalg.norm(
                group.head_count * (group.avg_price_head - exact_mean)
            )
            assert abs(sample_size - count / 10) <= 2 * count**0.5
            assert (
                abs(estimate - exact_mean)
                <= 18 * residual_norm / group.head_count.sum()
            )


def test_sampling_ignores_row_order_and_selects_ten_percent_of_duplicates(spark):
    rows = [lot()] * 500 + [
        lot(weight_range="400+", avg_price_head=n + 1) for n in range(500)
    ]
    sample = approximate.sampled_band_prices(lots_table(spark, rows))
    assert sample.where("weight_range = '200-280'").first().sampled_lots == 50
    reordered_df = lots_table(spark, rows[::-1]).repartition(5)
    assert_rows(approximate.sampled_band_prices(reordered_df), sample)


def test_price_factors_match_row_level_reference_fit(spark, tables):
    lots = run_reference_sql("priced_lots", tables)
    lots["week"] = lots.week.dt.strftime("%Y-%m-%d")
    dimensions = ["category", "weight_range", "week", "saleyard"]
    factors = dict.fromkeys(dimensions, 1.0)
    observed = lots.head_count * lots.avg_lwt_ckg
    fitted = lots.head_count
    for dimension in dimensions * 5:
        adjustment = (
            observed.groupby(lots[dimension]).sum()
            / fitted.groupby(lots[dimension]).sum()
        )
        factors[dimension] = factors[dimension] * adjustment
        fitted = fitted * lots[dimension].map(adjustment)
    expected = [
        (dimension, value, heads, factors[dimension][value])
        for dimension in dimensions
        for value, heads in lots.groupby(dimension).head_count.sum().items()
    ]
    assert_rows(queries.price_factors(spark, tables), expected)


def test_price_model_beats_category_median_baseline_after_cutoff(spark, sample_tables):
    lots = run_reference_sql("priced_lots", sample_tables)
    preds = queries.price_model(spark, sample_tables).toPandas()
    assert len(preds) == len(
        lots[lots.report_date >= CUTOFF_DATE].groupby(list(preds.columns[:5]))
    )
    baseline = median_baseline_error(
        lots[lots.report_date < CUTOFF_DATE], preds, preds.actual_ckg
    )
    assert (preds.predicted_ckg - preds.actual_ckg).abs().median() <= 0.7 * baseline


def test_forecast_beats_last_price_baseline(spark, sample_tables):
    lots = run_reference_sql("priced_lots", sample_tables)
    week_counts = (
        lots[lots.week < CUTOFF_DATE].groupby(["saleyard", "category"]).week.nunique()
    )
    preds = queries.forecast_weekly_prices(spark, sample_tables).toPandas()
    assert len(preds) == 4 * (week_counts >= 4).sum()
    errors = (
        preds[["forecast_ckg", "last_ckg"]]
        .div(preds.actual_ckg, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert errors.forecast_ckg <= 0.95 * errors.last_ckg


@pytest.mark.parametrize(
    "model", [prices.price_later_sales, prices.forecast_weekly_prices]
)
def test_future_prices_do_not_leak_into_predictions(spark, awkward_tables, model):
    priced_df = priced_lots(read_table(spark, awkward_tables, "lots"))
    inflated = F.when(F.col("report_date") >= PREDICT_FROM, 9).otherwise(1) * F.col(
        "avg_lwt_ckg"
    )
    original_preds = model(priced_df, PREDICT_FROM).drop("actual_ckg")
    assert_valid_prices(original_preds.toPandas().iloc[:, -1])
    perturbed_preds = model(priced_df.withColumn("avg_lwt_ckg", inflated), PREDICT_FROM)
    assert_rows(perturbed_preds.drop("actual_ckg"), original_preds)


def test_imputed_prices_beat_category_median_baseline(spark, sample_tables):
    lots = run_reference_sql("clean_lots", sample_tables).dropna(subset="report_date")
    lots = lots.query("head_count > 0 and avg_price_head > 0")
    train = lots[(lots.avg_lwt_ckg > 0) & ~is_held_out(lots)]
    preds = queries.impute_missing_prices(spark, sample_tables).toPandas()
    assert len(preds) == len(lots) - len(train)
    assert_valid_prices(preds.estimated_ckg)
    assert (preds.known_ckg.isna() == (preds.role == "missing")).all()
    baseline = median_baseline_error(train, preds, preds.known_ckg)
    assert (preds.estimated_ckg - preds.known_ckg).abs().median() <= 0.7 * baseline


def test_imputation_has_no_target_leakage(spark):
    holdout_date = date(2025, 4, 10)
    rows = [
        lot(),
        lot(
            report_date=holdout_date,
            avg_lwt_ckg=9000,
            min_lwt_ckg=8000,
            max_lwt_ckg=9900,
        ),
        lot(avg_lwt_ckg=0, saleyard="Unseen", category=None, weight_range="unseen"),
    ]
    imputed_df = prices.impute_missing_prices(lots_table(spark, rows))
    assert_rows(
        imputed_df.select("role", "known_ckg", "estimated_ckg"),
        [("check", 9000, 400), ("missing", None, 400)],
    )


def test_inferred_bands_meet_accuracy_threshold_on_held_out_lots(spark, sample_tables):
    lots = run_reference_sql("clean_lots", sample_tables).dropna(subset="report_date")
    lots = lots.query("avg_lwt_ckg > 0 and avg_price_head > 0")
    preds = queries.infer_weight_bands(spark, sample_tables).toPandas()
    assert len(preds) == (lots.weight_range.isin(["nan", ""]) | is_held_out(lots)).sum()
    holdout = preds[preds.role == "check"]
    assert (holdout.predicted_range == holdout.weight_range).mean() >= 0.85


def test_band_inference_uses_weights_not_label_text(spark):
    train_rows = [
        lot(weight_range="big", avg_price_head=600),
        lot(weight_range="0", avg_price_head=3000),
    ]
    test_rows = [
        lot(weight_range=None, avg_price_head=0.01),
        lot(weight_range=" ", avg_price_head=1e9),
        lot(weight_range="own", avg_price_head=700, report_date=date(2025, 4, 10)),
    ]
    inferred_df = weights.infer_weight_bands(lots_table(spark, train_rows + test_rows))
    assert_rows(
        inferred_df.select("weight_range", "role", "predicted_range"),
        [("nan", "missing", "big"), ("", "missing", "0"), ("own", "check", "big")],
    )


def load_saleyard_profiles(data_dir):
    lots = run_reference_sql("clean_lots", data_dir).query("head_count > 0")
    heads = lots.head_count
    return pd.crosstab(
        lots.saleyard, lots.category, heads, aggfunc="sum", normalize="index"
    )


def test_segment_distances_are_measured_to_centroid(spark, tables):
    df = queries.saleyard_segments(spark, tables).toPandas().set_index("saleyard")
    profiles = load_saleyard_profiles(tables)
    deltas = profiles - profiles.groupby(df.segment).transform("mean")
    assert set(df.segment) == set(range(5))
    np.testing.assert_allclose(
        df.distance[deltas.index], np.linalg.norm(deltas, axis=1), atol=1e-9
    )


def test_segments_have_low_inertia_and_are_deterministic(spark, sample_tables):
    lots = read_table(spark, sample_tables, "lots")
    profiles = load_saleyard_profiles(sample_tables)
    segments_df = segments.saleyard_segments(lots)
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).values.sum()
    assert (segments_df.toPandas().distance ** 2).sum() <= 0.35 * total_sum_of_squares
    assert_rows(segments.saleyard_segments(lots.repartition(7)), segments_df)


def test_segments_separate_nearly_identical_high_dimensional_profiles(spark):
    shared_lots = [
        lot(saleyard=name, category=f"c{n}") for name in "ABCDE" for n in range(300)
    ]
    unique_lots = [
        lot(saleyard=name, category=f"only {name}", head_count=1) for name in "ABCDE"
    ]
    segments_df = segments.saleyard_segments(
        lots_table(spark, shared_lots + unique_lots)
    )
    assert_rows(
        segments_df.select("segment", "distance"),
        [(segment, 0) for segment in range(5)],
    )


def test_equal_profiles_share_a_segment(spark):
    rows = [
        lot(),
        lot(saleyard="Birch", head_count=70),
        lot(saleyard="Cedar", category="Cow"),
    ]
    segments_df = segments.saleyard_segments(lots_table(spark, rows))
    by_yard = {row.saleyard: row for row in segments_df.collect()}
    assert (
        by_yard["Alder"].segment == by_yard["Birch"].segment != by_yard["Cedar"].segment
    )
    assert {row.distance for row in by_yard.values()} == {0}


def split_favourites(data_dir):
    rows = run_reference_sql("favourite_lists", data_dir).values
    favourites = {user: list(dict.fromkeys(yards)) for user, yards in rows}
    holdout = {
        user: yards.pop() for user, yards in favourites.items() if len(yards) >= 3
    }
    return {user: yards for user, yards in favourites.items() if yards}, holdout


def test_recommendations_match_brute_force_scoring(spark, tables):
    train, holdout = split_favourites(tables)
    freq = Counter(yard for yards in train.values() for yard in yards)
    pair_freq = Counter(
        (a, b) for yards in train.values() for a in yards for b in yards
    )

    def rank_candidates(yards):
        scores = {
            b: max(pair_freq[a, b] / freq[a] for a in yards)
            for b in freq
            if b not in yards
        }
        return sorted(
            scores, key=lambda b: (-scores[b], 0 if scores[b] else -freq[b], b)
        )

    expected = [
        (user, rank, yard, yard == holdout.get(user))
        for user, yards in train.items()
        for rank, yard in enumerate(rank_candidates(yards)[:5], 1)
    ]
    assert_rows(queries.recommend_saleyards(spark, tables), expected)


def test_recommendations_beat_popularity_baseline_on_held_out_favourites(
    spark, sample_tables
):
    train, holdout = split_favourites(sample_tables)
    freq = Counter(yard for yards in train.values() for yard in yards)
    popular = sorted(freq, key=lambda yard: (-freq[yard], yard))
    baseline = {
        user: [yard for yard in popular if yard not in train[user]][:5]
        for user in holdout
    }
    baseline_hits = sum(holdout[user] in baseline[user] for user in holdout)
    hits_df = queries.recommend_saleyards(spark, sample_tables).where("is_hidden")
    assert hits_df.count() >= 1.5 * baseline_hits


def test_recommendations_train_on_all_favourites_when_holdout_is_disabled(spark):
    favourites = table(
        spark, favourites_schema(), [(1, "u1", "A", "B", "C"), (2, "u2", "C")]
    )
    recommendations = followers.recommend_saleyards(favourites, hide_from=None)
    assert_rows(recommendations, [("u2", 1, "A", False), ("u2", 2, "B", False)])


@pytest.mark.parametrize(
    "query",
    [
        queries.price_model,
        queries.impute_missing_prices,
        queries.infer_weight_bands,
        queries.forecast_weekly_prices,
    ],
)
def test_models_return_no_rows_without_training_data(spark, tmp_path, query):
    data_dir = write_tables(tmp_path, {"lots": [lot(report_date=date(2025, 3, 30))]})
    assert_rows(query(spark, data_dir), [])
