"""Queries that extract, validate and ingest the deliveries in ``report_files``."""

from pyspark.sql import DataFrame, SparkSession

from yardbook.jobs import maintenance
from yardbook.operators import extract, report_checks, revisions
from yardbook.operators.selection import Selection
from yardbook.plans import AS_OF
from yardbook.sources.editions import publish
from yardbook.sources.tables import read_table, table_path
from yardbook.storage import scratch_folder


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_files")


def _landing_path(data_dir: str) -> str:
    return table_path(data_dir, "report_files")


def _import_lots_as_history(spark: SparkSession, data_dir: str) -> str:
    """Import the ``lots`` table into a writable scratch history and return its path."""
    history_path = scratch_folder(spark, "history")
    maintenance.import_lots(spark, table_path(data_dir, "lots"), history_path)
    return history_path


def extract_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed lots from every report file, with their source delivery and line."""
    return extract.extract_lots(_read_deliveries(spark, data_dir)).drop("landed_at")


def irregular_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the lines that extraction drops, truncates or parses incorrectly."""
    lines = report_checks.irregular_lines(_read_deliveries(spark, data_dir))
    return publish(lines, scratch_folder(spark, "quarantine"))


def unreadable_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw value that parses to null in a numeric field."""
    return report_checks.unreadable_measures(_read_deliveries(spark, data_dir))


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct header, when it was used and which known columns it is missing."""
    return report_checks.header_layouts(_read_deliveries(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early, fresh and backfilled reports per week."""
    return report_checks.arrival_lateness(_read_deliveries(spark, data_dir))


def weekly_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revisions to each weekly price caused by late and corrected reports."""
    lots = read_table(spark, data_dir, "lots")
    return revisions.price_revisions(lots, _read_deliveries(spark, data_dir))


def refresh_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the report files and return the stored weekly totals with each cell's change status."""
    history_path = _import_lots_as_history(spark, data_dir)
    totals_path = scratch_folder(spark, "weekly-totals")
    return maintenance.refresh_weekly_totals(
        spark, _landing_path(data_dir), history_path, totals_path
    )
