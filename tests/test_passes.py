"""Test how many times the history jobs scan their input. All lots and files are synthetic."""

import math
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.builders import TODAY, final_plan, lot, lots_table
from tests.comparison import assert_rows
from yardbook.jobs import maintenance
from yardbook.operators import joins, ranges
from yardbook.sources.history import History
from yardbook.sources.sheets import read_sheets, write_sheets
from yardbook.sources.stored import StoredTable

MANY_LOTS = [lot(saleyard=f"Yard {i // 4}", head_count=i % 4 + 1) for i in range(800)]
EDGE_CASE_LOTS = [
    {},
    lot(report_date=None),
    lot(saleyard=None),
    lot(saleyard=""),
    lot(category=None),
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 100)


class RowReadCounter:
    """Counts the rows Spark reads from DataFrames instrumented with ``on``."""

    def __init__(self, spark):
        self.rows = spark.sparkContext.accumulator(0)

    def on(self, df):
        accumulator = self.rows

        def count_row():
            accumulator.add(1)
            return True

        return df.filter(F.udf(count_row, "boolean").asNondeterministic()())


@pytest.fixture
def meter(spark):
    return RowReadCounter(spark)


@pytest.fixture
def history(spark, tmp_path):
    return History(spark, f"{tmp_path}/history")


def lots_per_file(lots_df):
    return [
        row["count"] for row in lots_df.groupBy(F.input_file_name()).count().collect()
    ]


def test_add_scans_input_once_to_plan_and_once_to_write(spark, meter, history):
    lots_df = meter.on(lots_table(spark, MANY_LOTS))
    history.add(lots_df)
    assert meter.rows.value == 2 * len(MANY_LOTS)
    assert_rows(history.read(), lots_table(spark, MANY_LOTS))


def test_table_stats_count_all_rows_and_report_only_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 1000)
    df = spark.range(3000).selectExpr(
        "if(id < 1000, NULL, id) AS key", "id DIV 2000 AS day"
    )
    stats = ranges.collect_table_stats(df, F.col("day"))
    assert (stats.size, stats.days) == (3000, {0: 2000, 1: 1000})
    assert stats.piles == set(df.filter("key IS NULL").select(stats.digest).first())
    assert ranges.collect_table_stats(df.limit(0)).size == 0


def test_range_partitioning_preserves_date_order_and_splits_large_report(
    spark, history
):
    days = [date(2025, 4, 1 + i % 30) for i in range(600)] + [TODAY] * 1000
    rows = [lot(report_date=day, head_count=i) for i, day in enumerate(days)]
    history.add(lots_table(spark, rows))
    assert max(lots_per_file(history.read())) < 150
    by_file = history.read().groupBy(F.input_file_name())
    bounds = [
        row[1:]
        for row in by_file.agg(F.min("report_date"), F.max("report_date")).collect()
    ]
    assert all(
        prev_max <= next_min
        for (_, prev_max), (next_min, _) in pairwise(sorted(bounds))
    )
    assert_rows(history.read(), lots_table(spark, rows))


def test_add_deduplicates_empty_undated_and_skewed_lots(spark, history):
    old_lot = lot(report_date=date(1999, 12, 31), head_count=None)
    for rows in (
        [],
        EDGE_CASE_LOTS * 30,
        [],
        EDGE_CASE_LOTS[:2],
        [old_lot],
        [*EDGE_CASE_LOTS * 30, old_lot | {"head_count": math.nan}],
    ):
        history.add(lots_table(spark, rows))
    assert_rows(history.read(), lots_table(spark, [*EDGE_CASE_LOTS, old_lot]))


def test_write_sheets_avoids_full_count_of_large_input(spark, meter, tmp_path):
    write_sheets(meter.on(lots_table(spark, MANY_LOTS).repartition(8)), str(tmp_path))
    assert meter.rows.value < 1.5 * len(MANY_LOTS)
    assert_rows(
        read_sheets(spark, str(tmp_path)).drop("sheet"), lots_table(spark, MANY_LOTS)
    )


def test_replace_reports_scans_affected_months_twice(
    spark, meter, history, monkeypatch
):
    history.add(lots_table(spark, MANY_LOTS))
    max_lots_per_file = max(lots_per_file(history.read()))
    scan = StoredTable.scan
    corrected_lot = lot(saleyard="Yard 0", head_count=99)
    with monkeypatch.context() as patch:
        patch.setattr(
            StoredTable, "scan", lambda table, segments: meter.on(scan(table, segments))
        )
        history.replace_reports(lots_table(spark, [corrected_lot]))
    assert meter.rows.value < 2.5 * len(MANY_LOTS)
    assert max(lots_per_file(history.read())) <= max_lots_per_file
    assert_rows(history.read(), lots_table(spark, [corrected_lot, *MANY_LOTS[4:]]))


@pytest.mark.parametrize("words", [1, 1024])
def test_replace_reports_keeps_unmatched_nulls_and_duplicates(
    spark, history, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    unmatched = [*EDGE_CASE_LOTS, *EDGE_CASE_LOTS, *MANY_LOTS[400:], *MANY_LOTS[400:]]
    history.add_with_repeats(
        lots_table(spark, [*unmatched, *MANY_LOTS[:400], lot(saleyard=" Yard 0\xa0")])
    )
    corrected = [
        row | {"head_count": 99} for row in [*MANY_LOTS[:400:4], *EDGE_CASE_LOTS[1:3]]
    ]
    for rows in (corrected * 2, []):
        history.replace_reports(lots_table(spark, rows))
        assert_rows(history.read(), lots_table(spark, unmatched + corrected))


def test_migration_scans_input_once_to_plan_and_once_to_write(spark, meter, history):
    lots_df = lots_table(spark, [*MANY_LOTS, *EDGE_CASE_LOTS] * 2)
    history.add_with_repeats(meter.on(lots_df))
    assert meter.rows.value == 2 * lots_df.count()
    history.add_with_repeats(lots_df)
    history.add_with_repeats(lots_df.limit(0))
    assert_rows(history.read(), lots_df)


def test_migration_preserves_duplicates_and_spreads_them_across_files(spark, history):
    duplicates_df = lots_table(spark, [lot()] * 800).repartition(8)
    history.add_with_repeats(duplicates_df)
    assert max(lots_per_file(history.read())) < 400
    assert_rows(history.read(), duplicates_df)


def test_quarantine_pushes_down_malformed_record_filter(
    spark, history, tmp_path, monkeypatch
):
    published = []
    monkeypatch.setattr(maintenance, "publish", lambda df, root: published.append(df))
    file = tmp_path / "own.csv"
    # Synthetic records, two of them deliberately truncated.
    file.write_text("Saleyard,Head Count\nAlder,1\ncut\n\n,\ncut\n")
    migrated_df = maintenance.migrate_history(spark, str(file), history.root)
    assert "PushedFilters: [IsNotNull(malformed)]" in final_plan(published[0])
    assert_rows(published[0].select("line_text"), [("cut",), ("cut",)])
    assert_rows(
        migrated_df.select("saleyard", "head_count"), [("Alder", 1), (None, None)]
    )
