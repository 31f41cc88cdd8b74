"""Tests for dashboard outputs, checked against hand-calculated results for nine lots."""

import csv
from dataclasses import replace
from datetime import date

import pytest

from tests.builders import TODAY, lot, lots_table, table
from tests.comparison import assert_rows
from yardbook.jobs.dashboard import export_selection, run_dashboard
from yardbook.operators.facets import filter_options
from yardbook.operators.favourites import get_user_favourites, ranked_favourites
from yardbook.operators.provenance import export_rows, reports_used
from yardbook.operators.selection import Selection, select_lots
from yardbook.operators.summary import band_summary, display_summary, focus_summaries
from yardbook.operators.trend import (
    DEFAULT_METRIC,
    rolling_average,
    trend_matrix,
    weekly_trend,
)
from yardbook.schema import LOT_COLUMNS, favourites_schema
from yardbook.sources.editions import read_published
from yardbook.sources.history import History
from yardbook.sources.tables import read_favourites

# head_change is not used in any average, so these tests use it as a row ID.
COLUMNS = (*LOT_COLUMNS[:7], "avg_lwt_ckg", "avg_price_head")
NINE_LOTS = [
    ("Alder", date(2025, 4, 15), "Steer", "200-280", "Feeder", 10, 1, 400, 1000),
    ("Birch", date(2025, 4, 10), "Steer\t", "200-280", "Restocker", 30, 2, 500, 1400),
    ("Alder\xa0", date(2025, 4, 15), "Steer", "400+", "Processor", 10, 3, 400, 2000),
    ("Alder", date(2025, 4, 13), "Steer", "400+", "Processor", 10, 4, None, 1000),
    ("Birch", date(2025, 4, 10), "Steer", "1000+", "Processor", 0, 5, 300, 3300),
    ("Alder", date(2025, 4, 15), "Steer", None, "Feeder", 20, 6, 250, 500),
    ("Birch", date(2025, 4, 15), "Cow", "400+", "Processor", 8, 7, 300, 1800),
    ("Birch", date(2025, 4, 9), "Steer", "200-280", "Feeder", 10, 8, 300, 600),
    ("Cedar", date(2025, 4, 14), "Bull", "200-280", "Feeder", 5, 9, 0, 900),
]
STEERS = Selection(TODAY, 7, saleyards=("Alder", "Birch"), categories=("Steer",))
STEER_SUMMARY = [
    (1, "1000+", False, 0, 0, 0),
    (2, "200-280", False, 272.5, 4.75, 1300),
    (3, "400+", False, 250, 2, 1500),
    (4, "nan", False, 200, 2.5, 500),
    (5, "Grand Total", True, 248.75, 3.5, 1150),
]


@pytest.fixture(scope="module")
def lots(spark):
    return lots_table(spark, (dict(zip(COLUMNS, row)) for row in NINE_LOTS))


@pytest.fixture(scope="module")
def history(spark, lots, tmp_path_factory):
    store = History(spark, str(tmp_path_factory.mktemp("history")))
    store.add(lots)
    return store.root


def numbers(df):
    return sorted(row.head_change for row in df.collect())


def test_window_lower_bound_is_exclusive(lots):
    assert numbers(select_lots(lots, STEERS)) == [1, 2, 3, 4, 5, 6]


def test_window_has_no_upper_bound_and_drops_null_dates(spark):
    rows = [
        lot(report_date=date(2030, 1, 1), head_change=1),
        lot(report_date=None, head_change=2),
    ]
    assert numbers(select_lots(lots_table(spark, rows), Selection(TODAY))) == [1]


def test_null_saleyard_can_be_selected_as_nan(spark):
    rows = [lot(saleyard=None, head_change=1), lot(saleyard="Tenanby", head_change=2)]
    assert numbers(
        select_lots(lots_table(spark, rows), Selection(TODAY).at("nan"))
    ) == [1]


def test_summary_weights_by_head_count_including_unpriced_lots(lots):
    assert_rows(band_summary(select_lots(lots, STEERS)), STEER_SUMMARY)


def test_display_summary_uses_lexicographic_order_and_display_headers(lots):
    display_df = display_summary(band_summary(select_lots(lots, STEERS)), headings=True)
    headers = ["Weight Range", "Sum of Av LW", "Sum of Av c/kg LW", "Sum of Av $/hd"]
    assert display_df.columns[1:] == headers
    assert [tuple(row) for row in display_df.collect()][:2] == [
        (1, "1000+", "0.00", "0.00", "0.00"),
        (2, "200-280", "272.50", "4.75", "1,300.00"),
    ]


def test_zero_price_per_kg_gives_zero_weight_instead_of_infinity(lots):
    summaries = focus_summaries(
        lots, Selection(TODAY).at("Alder"), ["Cedar", "Nowhere"]
    )
    expected = [
        ("Cedar", "200-280", False, 0, 0, 900),
        ("Cedar", "Grand Total", True, 0, 0, 900),
    ]
    assert_rows(summaries, expected)


def test_empty_selection_has_no_total_row(lots):
    assert_rows(band_summary(select_lots(lots, STEERS.at("Nowhere"))), [])


def test_summary_is_unchanged_when_head_count_is_split_across_rows(lots):
    quarter, rest = (
        lots.withColumn("head_count", lots.head_count * frac) for frac in (0.25, 0.75)
    )
    assert_rows(band_summary(select_lots(quarter.union(rest), STEERS)), STEER_SUMMARY)


def test_trend_ignores_window_and_drops_bands_with_zero_head_count(lots):
    matrix = trend_matrix(weekly_trend(lots, STEERS))
    assert matrix.columns == ["week", "200-280", "400+", "nan"]
    assert [tuple(row) for row in matrix.collect()] == [
        (date(2025, 4, 7), 1200, 1000, None),
        (date(2025, 4, 14), 1000, 2000, 500),
    ]


def test_trend_accepts_empty_metrics_and_rejects_unknown_metrics(lots):
    assert_rows(weekly_trend(lots, metrics=[]), [])
    with pytest.raises(ValueError, match="median"):
        weekly_trend(lots, metrics=["median"])


def test_trend_matrix_accepts_dot_in_band_name(spark):
    matrix = trend_matrix(
        weekly_trend(lots_table(spark, [lot(weight_range="200.1-280")]))
    )
    assert matrix.first().asDict() == {"week": date(2025, 4, 14), "200.1-280": 1000}


def test_rolling_average_includes_lookback_before_start_date(spark):
    prices = {
        date(2023, 12, 25): 9000,
        date(2023, 12, 26): 2000,
        date(2024, 1, 1): 1000,
    }
    df = lots_table(
        spark, (lot(report_date=day, avg_price_head=prices[day]) for day in prices)
    )
    assert_rows(rolling_average(df), [("200-280", date(2024, 1, 1), 20, 375, 4, 1500)])


def test_filter_options_depend_only_on_preceding_filters(lots):
    options = filter_options(
        lots, STEERS, favourites=["Birch", "Aspen", "Birch"]
    ).collect()
    values_by_facet = {}
    for row in sorted(options, key=lambda row: row.position):
        values_by_facet.setdefault(row.facet, []).append(row.value)
    assert values_by_facet == {
        "saleyard": ["Alder", "Aspen", "Birch", "Cedar"],
        "category": ["Cow", "Steer"],
        "weight_range": ["1000+", "200-280", "400+", "nan"],
        "sale_prefix": ["Feeder", "Processor", "Restocker"],
    }
    defaults = [row for row in options if row.default_rank]
    preselected = {row.value: (row.default_rank, row.has_data) for row in defaults}
    assert preselected == {"Birch": (1, True), "Aspen": (2, False)}


def test_reports_used_are_listed_chronologically(lots):
    assert_rows(
        reports_used(select_lots(lots, replace(STEERS, window_days=30))),
        [
            ("Alder", "13 April 2025, 15 April 2025"),
            ("Birch", "9 April 2025, 10 April 2025"),
        ],
    )


def test_export_matches_dates_and_saleyards_independently(lots):
    assert numbers(export_rows(lots, STEERS)) == [1, 2, 3, 4, 5, 6, 7]


def test_export_with_all_filters_contains_only_selected_lots(spark, history, tmp_path):
    export = export_selection(spark, history, str(tmp_path), STEERS, all_filters=True)
    assert_rows(export.summary, STEER_SUMMARY)
    assert numbers(export.all_data) == numbers(export.by_category) == [1, 2, 3, 4, 5, 6]


def test_favourites_use_first_row_per_user_even_if_empty(spark):
    rows = [
        (9, "u1", "Elm"),
        (2, "u1", "Birch", "", None, " Alder"),
        (3, "u2"),
        (4, "u2", "Elm"),
    ]
    favourites = table(spark, favourites_schema(), rows)
    assert_rows(
        ranked_favourites(favourites), [("u1", 1, "Birch"), ("u1", 2, " Alder")]
    )
    assert get_user_favourites(favourites, "nobody") == []


def test_favourites_csv_preserves_row_order_and_allows_any_column_count(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 200})
    later_rows = [f"u1,Later {i},,,,,," for i in range(60)]
    file = tmp_path / "favourites.csv"
    file.write_text(
        "\n".join(["User,a,b,c,d,e,f,g", 'u1,Birch,,,,,,"Elm, North"', *later_rows])
    )
    assert get_user_favourites(read_favourites(spark, str(file)), "u1") == [
        "Birch",
        "Elm, North",
    ]


def test_favourites_parquet_allows_any_column_count(spark, tmp_path):
    path = str(tmp_path / "favourites.parquet")
    wide_df = table(spark, favourites_schema(12), [(1, "u1", *"ABCDEFGHIJKL")])
    wide_df.write.parquet(path)
    assert get_user_favourites(read_favourites(spark, path), "u1") == list(
        "ABCDEFGHIJKL"
    )


@pytest.fixture
def favourites(tmp_path):
    file = tmp_path / "favourites.csv"
    file.write_text("User,Favourite_1,Favourite_2\nu1,Birch,Alder\n")
    return str(file)


def test_dashboard_defaults_to_user_favourites(spark, history, favourites, tmp_path):
    out = str(tmp_path / "out")
    dashboard = run_dashboard(spark, history, favourites, out, "u1", STEERS.at())
    assert dashboard.selection.saleyards == ("Birch", "Alder")
    assert_rows(read_published(spark, f"{out}/summary"), STEER_SUMMARY)
    assert numbers(dashboard.export.by_category) == [1, 2, 3, 4, 5, 6, 7]
    counts = {"options": 12, "trend": 5, "reports_used": 2}
    assert {
        name: read_published(spark, f"{out}/{name}").count() for name in counts
    } == counts


def test_display_csvs_contain_formatted_summary_and_trend_pivoted_by_band(
    spark, history, favourites, tmp_path
):
    def read_csv_rows(name):
        (file,) = (tmp_path / name).glob("*/*.csv")
        return list(csv.reader(file.read_text().splitlines()))

    result = run_dashboard(
        spark, history, favourites, str(tmp_path), "u1", STEERS, display=True
    )
    display_df = display_summary(result.export.summary, headings=True)
    rows = [[cell or "" for cell in row[1:]] for row in sorted(display_df.collect())]
    assert read_csv_rows("summary_display") == [display_df.columns[1:], *rows]
    assert rows[-1][0] == "Grand Total"

    (_, *bands), *weeks = read_csv_rows(f"chart_{DEFAULT_METRIC}")
    cells = {
        (row[0], band, cell)
        for row in weeks
        for band, cell in zip(bands, row[1:])
        if cell
    }
    assert cells == {
        (str(r.week), r.weight_range, str(r.value)) for r in result.trend.collect()
    }
    assert len(cells) == 5 and weeks == sorted(weeks)


def test_whole_market_overrides_user_favourites(spark, history, favourites, tmp_path):
    out = str(tmp_path / "out")
    selection = Selection(TODAY)
    dashboard = run_dashboard(
        spark, history, favourites, out, "u1", selection, whole_market=True
    )
    assert_rows(
        dashboard.reports_used.select("saleyard"), [("Alder",), ("Birch",), ("Cedar",)]
    )


def test_dashboard_returns_trend_when_window_is_empty(
    spark, history, favourites, tmp_path
):
    next_year = Selection(date(2026, 4, 16))
    dashboard = run_dashboard(
        spark, history, favourites, str(tmp_path / "out"), "guest", next_year
    )
    assert dashboard.export.summary.count() == dashboard.export.by_category.count() == 0
    assert dashboard.trend.count() == 5
