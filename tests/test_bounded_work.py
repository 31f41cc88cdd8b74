"""Tests for shuffle size and rows per task in the history jobs. All test data is synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    deliveries_table,
    final_plan,
    lot,
    lots_table,
    make_report_csv,
)
from tests.comparison import assert_rows
from yardbook.jobs import maintenance
from yardbook.operators import history_checks, joins, ranges
from yardbook.sources import csv_files, sheets
from yardbook.sources.history import History, _MonthPartitionedTable
from yardbook.sources.stored import KeyedTable, StoredTable
from yardbook.storage import materialize

MANY_LOTS = [lot(saleyard=f"Yard {i // 4}", head_count=i % 4 + 1) for i in range(2000)]
COW_REPORT = make_report_csv("Cow,400+,5,300,1800")


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 100)


@pytest.fixture
def source(spark, tmp_path):
    lots_table(spark, MANY_LOTS * 2).coalesce(1).write.parquet(
        f"{tmp_path}/lots.parquet"
    )
    return f"{tmp_path}/lots.parquet"


@pytest.fixture
def history(spark, source, tmp_path):
    maintenance.import_lots(spark, source, f"{tmp_path}/history")
    return History(spark, f"{tmp_path}/history")


@pytest.fixture
def landing(spark, tmp_path):
    files = deliveries_table(
        spark, ("Yard_7_16-04-2025.csv", COW_REPORT), ("notes.txt", COW_REPORT)
    )
    files.write.parquet(f"{tmp_path}/files.parquet")
    return f"{tmp_path}/files.parquet"


@pytest.fixture
def shuffled(monkeypatch):
    """Record the shuffle row counts of each stored table's latest write, keyed by table root."""
    sizes_by_root = {}
    original_commit = StoredTable.commit

    def commit_spy(table, df, *args):
        sizes_by_root[table.root] = shuffle_sizes(df)
        return original_commit(table, df, *args)

    monkeypatch.setattr(StoredTable, "commit", commit_spy)
    return sizes_by_root


@pytest.fixture
def one_core(spark):
    """Make Spark pack files into partitions as it does when files far outnumber cores."""
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    yield
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def shuffle_sizes(df):
    """Run a query and return the number of rows in each of its shuffles."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return [
        float(size)
        for size in re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    ]


def max_rows_per_file(df):
    return max(Counter(df.select(F.input_file_name()).collect()).values())


def max_rows_per_partition(df):
    return max(Counter(df.select(F.spark_partition_id()).collect()).values())


def test_same_reports_shuffles_only_matching_lots(spark, like_large_data, history):
    matched_df = history.same_reports(lots_table(spark, [lot(saleyard="Yard 0")]))
    assert max(shuffle_sizes(matched_df)) == 4
    assert_rows(matched_df, lots_table(spark, MANY_LOTS[:4]))


def test_added_lots_are_shuffled_once(spark, like_large_data, shuffled, history):
    assert len(shuffled[history.root]) == 1
    assert_rows(history.read(), lots_table(spark, MANY_LOTS))


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("words", [1, 1024])
def test_prefiltered_join_is_exact_regardless_of_filter_size(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(600).selectExpr("id", "nullif(id % 300, 0) AS key")
    keys_df = spark.range(0, 900, 3).selectExpr("nullif(id, 0) AS key")
    assert_rows(
        joins.prefiltered_join(df, keys_df, how),
        joins.join_on(df, keys_df, ["key"], how),
    )


def test_skewed_duplicates_are_removed_before_shuffle(
    spark, small_tasks, shuffled, tmp_path
):
    history = History(spark, str(tmp_path))
    duplicates = [lot(head_change=0.0), lot(head_change=-0.0)] * 2500
    history.add(lots_table(spark, MANY_LOTS[:200] + duplicates))
    assert max(shuffled[history.root]) == 201
    assert_rows(history.read(), lots_table(spark, MANY_LOTS[:200] + duplicates[:1]))


def test_write_sheets_splits_large_sheet_across_files(spark, small_tasks, tmp_path):
    lots = lots_table(spark, [*MANY_LOTS, lot(category="Cow"), lot(category=None)])
    lots.repartition(4).write.parquet(f"{tmp_path}/lots")
    sheets.write_sheets(spark.read.parquet(f"{tmp_path}/lots"), f"{tmp_path}/sheets")
    written_df = sheets.read_sheets(spark, f"{tmp_path}/sheets")
    assert max_rows_per_file(written_df) < len(MANY_LOTS)
    assert_rows(written_df.drop("sheet"), lots.filter("category IS NOT NULL"))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_csv_export_limits_rows_per_file(spark, source, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "LOTS_PER_FILE", 300)
    exported_df = maintenance.export_history_csv(spark, source, f"{tmp_path}/csv")
    assert max_rows_per_file(exported_df) == 300
    assert_rows(exported_df, lots_table(spark, MANY_LOTS * 2))


def test_csv_parsing_codegen_stays_under_jit_method_limit(
    spark, tmp_path, settings, capsys
):
    settings({"spark.sql.adaptive.enabled": False})
    file = tmp_path / "own.csv"
    file.write_text(
        'Saleyard,Head Count\nAlder,1\n"Elm, ""Old""","2"\n5" pipe,3\n"",\n'
    )
    records = csv_files.read_history_records(spark, str(file)).filter("is_record")
    records.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
    assert_rows(
        records.select("saleyard", "head_count", "malformed"),
        [
            ("Alder", 1, None),
            ('Elm, "Old"', 2, None),
            ('5" pipe', 3, None),
            (None, None, None),
        ],
    )


def test_replace_reports_shuffles_unchanged_reports_once(
    spark, like_large_data, history, shuffled
):
    corrected_lot = lot(saleyard="Yard 0", head_count=99)
    history.replace_reports(lots_table(spark, [corrected_lot]))
    assert sum(shuffled[history.root]) < 1.1 * len(MANY_LOTS)
    assert_rows(history.read(), lots_table(spark, [corrected_lot, *MANY_LOTS[4:]]))


def test_compaction_scales_task_count_with_row_count(
    spark, small_tasks, source, tmp_path
):
    history = History(spark, f"{tmp_path}/compact")
    monthly_stats = maintenance.compact_history(spark, source, history.root)
    assert_rows(monthly_stats.select("rows_before", "rows_after"), [(4000, 2000)])
    assert max_rows_per_file(history.read()) < 200


def test_totals_refresh_limits_rows_per_task(
    spark, small_tasks, history, landing, tmp_path
):
    totals = maintenance.refresh_weekly_totals(
        spark, landing, history.root, f"{tmp_path}/totals"
    )
    assert_rows(
        totals.groupBy("action").sum("lot_count"),
        [("unchanged", 2000), ("inserted", 1)],
    )
    assert max_rows_per_file(history.read()) < 200


def test_csv_import_limits_rows_per_task(spark, small_tasks, history, tmp_path):
    new_lots = [row | {"category": "Cow"} for row in MANY_LOTS[:1000]]
    csv_files.write_history_csv(
        lots_table(spark, MANY_LOTS[:500] + new_lots), f"{tmp_path}/csv"
    )
    (csv_dir,) = tmp_path.glob("csv/edition=*")
    maintenance.import_history_csv(spark, str(csv_dir), history.root, f"{tmp_path}/out")
    assert_rows(history.read(), lots_table(spark, MANY_LOTS + new_lots))
    assert max_rows_per_file(history.read()) < 200


def test_quality_audit_avoids_map_side_aggregation(spark, small_tasks, source):
    audit = history_checks.quality_audit(spark.read.parquet(source))
    scan_stage = final_plan(audit).rpartition("Exchange")[2]
    assert "Aggregate" not in scan_stage and ", 40)" in scan_stage
    assert_rows(audit.groupBy("lot_count", "surplus_copies").count(), [(8, 4, 500)])


def test_compaction_sorts_once_without_aggregate(
    spark, small_tasks, source, tmp_path, monkeypatch
):
    plans = []
    original_arrange = _MonthPartitionedTable.arrange

    def arrange_spy(table, df):
        plans.append(final_plan(original_arrange(table, df)))
        return original_arrange(table, df)

    monkeypatch.setattr(_MonthPartitionedTable, "arrange", arrange_spy)
    maintenance.compact_history(spark, source, f"{tmp_path}/compact")
    assert [re.findall(r"\w*Aggregate|\bSort\b", plan) for plan in plans] == [["Sort"]]
    assert_rows(
        History(spark, f"{tmp_path}/compact").read(), lots_table(spark, MANY_LOTS)
    )


def test_merge_duplicate_rows_sums_weights_and_normalises_negative_zero(spark):
    rows = [
        ("a", -0.0, 1),
        ("a", 0.0, 2),
        ("b", -0.0, 4),
        (None, None, 8),
        (None, None, 16),
    ]
    df = spark.createDataFrame(rows, "name string, change double, copies int")
    merged_df = ranges.merge_duplicate_rows(df, ["name"], "copies")
    stringified_df = merged_df.withColumn("change", F.col("change").cast("string"))
    assert_rows(stringified_df, [("a", "0.0", 3), ("b", "0.0", 4), (None, None, 24)])


@pytest.mark.parametrize(
    "write", ["add", "add_with_repeats", "replace_months", "replace_reports"]
)
def test_writes_limit_rows_per_scan_task(
    spark, small_tasks, one_core, history, tmp_path, write
):
    target = History(spark, f"{tmp_path}/copy")
    partition_id = F.spark_partition_id().cast("double")
    getattr(target, write)(history.read().withColumn("head_change", partition_id))
    assert max(Counter(target.read().select("head_change").collect()).values()) < 200
    assert_rows(
        target.read().drop("head_change"),
        lots_table(spark, MANY_LOTS).drop("head_change"),
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum") is None


def test_totals_aggregation_and_read_limit_rows_per_task(
    spark, small_tasks, like_large_data, history, landing, tmp_path, monkeypatch
):
    max_partition_sizes = []

    def commit_spy(table, df, *args):
        max_partition_sizes.append(max_rows_per_partition(df))
        return StoredTable.commit(table, df, *args)

    monkeypatch.setattr(KeyedTable, "commit", commit_spy)
    totals = maintenance.refresh_weekly_totals(
        spark, landing, history.root, f"{tmp_path}/totals"
    )
    assert max(max_partition_sizes) < 50
    assert "Sort" not in final_plan(totals).rpartition("Exchange")[2]
    assert_rows(
        totals.groupBy("action").sum("lot_count"),
        [("unchanged", 2000), ("inserted", 1)],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_reimporting_existing_reports_limits_rows_per_task(
    spark, small_tasks, like_large_data, history, source, monkeypatch
):
    max_partition_sizes = []

    def materialize_spy(df):
        max_partition_sizes.append(max_rows_per_partition(df))
        return materialize(df)

    monkeypatch.setattr("yardbook.sources.history.materialize", materialize_spy)
    maintenance.import_lots(spark, source, history.root)
    assert max(max_partition_sizes) < 200
    assert_rows(history.read(), lots_table(spark, MANY_LOTS))


def test_parsed_csv_is_written_as_task_sized_files(spark, small_tasks, tmp_path):
    file = tmp_path / "own.csv"
    file.write_text(
        "Saleyard,Head Count\n" + "".join(f"Alder,{heads}\n" for heads in range(1000))
    )
    lots = maintenance.import_history_csv(
        spark, str(file), f"{tmp_path}/lots", f"{tmp_path}/out"
    )
    assert max_rows_per_file(lots) == 100
    assert_rows(lots.select("head_count"), [(heads,) for heads in range(1000)])
