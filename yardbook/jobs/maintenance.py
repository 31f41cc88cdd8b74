"""Maintenance jobs that import, compact, split and aggregate the stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.dates import month_start, week_start
from yardbook.functions.metrics import lot_total_aggs, total
from yardbook.functions.numbers import finite
from yardbook.jobs.ingest import ParsedFiles
from yardbook.operators.history_lines import (
    history_lots,
    malformed_lines,
    parse_history_lines,
)
from yardbook.operators.joins import join_on
from yardbook.operators.lots import clean_lots
from yardbook.operators.ordered import number_rows
from yardbook.operators.ranges import bounded_tasks, materialize_in_chunks
from yardbook.schema import LOT_COLUMNS, TEXT_LINES
from yardbook.session import run_concurrently
from yardbook.sources.csv_files import (
    FILE_ORDER,
    read_history_csv,
    read_history_records,
    write_history_csv,
)
from yardbook.sources.editions import publish
from yardbook.sources.history import History, is_history, read_lots
from yardbook.sources.landing import read_landing
from yardbook.sources.sheets import read_sheets, write_sheets
from yardbook.sources.stored import KeyedTable, StoredTable
from yardbook.sources.tables import is_parquet
from yardbook.storage import materialize

WEEKLY_GROUP_KEYS = ["week", "saleyard", "weight_range"]
WEEKLY_SUM_COLUMNS = ["lot_count", "heads", "dollars"]
WEEKLY_TOTALS_SCHEMA = (
    "week date, saleyard string, weight_range string, "
    "lot_count bigint, heads double, dollars double, action string, version bigint"
)


def import_lots(spark: SparkSession, source: str, history: str) -> None:
    """Import deduplicated lots into a history from a plain Parquet table or another history."""
    History(spark, history).add(read_lots(spark, source))


def import_history_csv(
    spark: SparkSession, source: str, history: str, out: str
) -> DataFrame:
    """Import a CSV export into the history and return its lots with their line numbers.

    ``source`` is a CSV file or directory, with columns mapped by each file's header, or a Parquet
    table of numbered lines with the 14 columns in table order. Lines with the wrong field count are
    published under ``out`` as ``malformed_lines``.
    """
    if is_parquet(source):
        parsed = parse_history_lines(spark.read.schema(TEXT_LINES).parquet(source))
    else:
        parsed = number_rows(read_history_records(spark, source), "line_no", FILE_ORDER)
        parsed = parsed.filter("is_record")
    records = materialize_in_chunks(parsed)
    lots = history_lots(records)
    run_concurrently(
        spark,
        lambda: History(spark, history).add(lots),
        lambda: publish(malformed_lines(records), f"{out}/malformed_lines"),
    )
    return lots


def migrate_history(spark: SparkSession, source: str, history: str) -> DataFrame:
    """Load a user's CSV file or directory, preserving duplicates, and return the history.

    Columns are mapped by each file's header. Records whose field count differs from their header,
    and files with no recognised column names, are published as ``_quarantine`` inside ``history``.
    The migration is idempotent.
    """
    store = History(spark, history)
    parsed = read_history_records(spark, source).filter("is_record")
    records = materialize_in_chunks(parsed.select("file", "malformed", *LOT_COLUMNS))
    malformed_text = F.col("malformed")
    # Unlike ``dropna``, this filter is pushed down, so the scan skips files with only valid records.
    malformed = records.filter(malformed_text.isNotNull()).select(
        "file", malformed_text.alias("line_text")
    )
    run_concurrently(
        spark,
        lambda: store.add_with_repeats(records.filter(malformed_text.isNull())),
        lambda: publish(malformed, f"{history}/_quarantine"),
    )
    return store.read()


def export_history_csv(spark: SparkSession, history: str, out: str) -> DataFrame:
    """Export the full history to CSV and return the lots read back from the output."""
    write_history_csv(read_lots(spark, history), out)
    return read_history_csv(spark, out)


def split_by_category(spark: SparkSession, history: str, out: str) -> DataFrame:
    """Write one output per category and return lot and head counts from the written data."""
    write_sheets(read_lots(spark, history), out)
    total_heads = total(finite(F.col("head_count")))
    by_sheet = read_sheets(spark, out).groupBy("category", "sheet")
    return by_sheet.agg(F.count("*").alias("lot_count"), total_heads.alias("heads"))


def compact_history(spark: SparkSession, source: str, history: str) -> DataFrame:
    """Deduplicate and rewrite lots by month; return monthly row and head counts before and after.

    ``source`` may be the history itself, in which case its small editions are compacted into one.
    Readers see the old rows until the write completes.
    """
    source_lots = read_lots(spark, source)
    store = History(spark, history)
    store.replace_months(source_lots)

    def aggregate_by_month(lots: DataFrame, suffix: str) -> DataFrame:
        return lots.groupBy(month_start("report_date").alias("report_month")).agg(
            F.count("*").alias(f"rows_{suffix}"),
            total(finite(F.col("head_count"))).alias(f"heads_{suffix}"),
        )

    comparison = join_on(
        aggregate_by_month(source_lots, "before"),
        aggregate_by_month(store.read(), "after"),
        ["report_month"],
    )
    return comparison.select(
        "report_month", "rows_before", "rows_after", "heads_before", "heads_after"
    )


def list_superseded(spark: SparkSession, location: str) -> list[str]:
    """List a history's or stored table's superseded folders, needed only by in-flight readers."""
    if is_history(spark, location):
        return History(spark, location).superseded_folders()
    return StoredTable(spark, location, schema="").superseded_folders()


def _aggregate_weekly_totals(lots: DataFrame) -> DataFrame:
    dated_lots = clean_lots(lots.filter(F.col("report_date").isNotNull()))
    grouped = dated_lots.withColumn("week", week_start("report_date")).groupBy(
        WEEKLY_GROUP_KEYS
    )
    return grouped.agg(*lot_total_aggs()).select(
        *WEEKLY_GROUP_KEYS, *WEEKLY_SUM_COLUMNS
    )


def _update_totals(history: History, table: KeyedTable) -> None:
    """Update the totals incrementally, or recompute them if the history has been rewritten.

    Each write is labelled with the history version it covers, so no lot is double-counted.
    """
    last_version = table.last_label()
    current_version = history.version()
    new_lots = history.added_after(int(last_version)) if last_version else None
    version_col = F.lit(current_version).cast("bigint").alias("version")
    if new_lots is None:
        lots = history.read()
        full_totals = _aggregate_weekly_totals(lots).select(
            "*", F.lit("inserted").alias("action"), version_col
        )
        with bounded_tasks(history.spark, lots.count()):
            table.replace(full_totals, str(current_version))
        return
    sum_aggs = (F.sum(name).alias(name) for name in WEEKLY_SUM_COLUMNS)
    action = F.when(F.count("*") > 1, "updated").otherwise("inserted").alias("action")
    with bounded_tasks(history.spark, new_lots.count() + table.size()):
        increments = materialize(_aggregate_weekly_totals(new_lots))
        rows_to_merge = table.read(increments).unionByName(
            increments, allowMissingColumns=True
        )
        table.write(
            rows_to_merge.groupBy(WEEKLY_GROUP_KEYS).agg(
                *sum_aggs, action, version_col
            ),
            str(current_version),
        )


def refresh_weekly_totals(
    spark: SparkSession, landing: str, history: str, totals: str
) -> DataFrame:
    """Merge landing files into the history and refresh its stored weekly totals.

    The first refresh aggregates the full history. Later refreshes upsert only the groups with new
    lots, regardless of which job added them, and are safe to rerun or restart. Returns all
    totals, with the ``action`` that this refresh took on each.
    """
    store = History(spark, history)
    table = KeyedTable(spark, totals, WEEKLY_TOTALS_SCHEMA, WEEKLY_GROUP_KEYS)
    if table.last_label() is None:
        _update_totals(store, table)
    last_version = int(table.last_label())
    ParsedFiles.of(read_landing(spark, landing)).add_to(store)
    if store.version() > last_version:
        _update_totals(store, table)
    action = F.when(F.col("version") > last_version, F.col("action")).otherwise(
        "unchanged"
    )
    return table.read().withColumn("action", action).drop("version")
