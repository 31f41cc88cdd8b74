"""Planning, recording and auditing downloads."""

from pyspark.sql import DataFrame, SparkSession

from yardbook.jobs import acquisition
from yardbook.operators import attempts, catalog, ledger
from yardbook.sources.tables import read_table, table_path
from yardbook.storage import scratch_folder


def _read_ledger_files_and_lots(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("download_ledger", "report_files", "lots")
    return [read_table(spark, data_dir, name) for name in table_names]


def writable_ledger(spark: SparkSession, data_dir: str) -> str:
    """Initialise a writable ledger from the ``download_ledger`` table and return its path."""
    ledger_path = scratch_folder(spark, "ledger")
    acquisition.start_ledger(
        spark, table_path(data_dir, "download_ledger"), ledger_path
    )
    return ledger_path


def plan_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the available reports missing from the ledger, with their file names."""
    return acquisition.plan_downloads(
        spark,
        catalog=table_path(data_dir, "report_catalog"),
        ledger=table_path(data_dir, "download_ledger"),
        out=scratch_folder(spark, "plan"),
    )


def record_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each successful download once and return the updated ledger."""
    attempts_path = table_path(data_dir, "download_attempts")
    return acquisition.record_downloads(
        spark, attempts_path, writable_ledger(spark, data_dir)
    )


def acquisition_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the downloads, record the successful ones, and return each report's outcome."""
    return acquisition.run_acquisition(
        spark,
        catalog=table_path(data_dir, "report_catalog"),
        ledger=writable_ledger(spark, data_dir),
        attempts=table_path(data_dir, "download_attempts"),
        out=scratch_folder(spark, "acquisition"),
    )


def screen_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entry in the publisher's catalog by download eligibility, with the reason."""
    return catalog.screen_catalog(read_table(spark, data_dir, "report_catalog"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute download coverage of the available reports per saleyard."""
    report_catalog = read_table(spark, data_dir, "report_catalog")
    return catalog.catalog_coverage(
        report_catalog, read_table(spark, data_dir, "download_ledger")
    )


def import_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the download log as a typed ledger with one row per report."""
    source_path = table_path(data_dir, "download_ledger")
    return acquisition.import_ledger(
        spark, source_path, scratch_folder(spark, "ledger")
    )


def carry_over_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows with the same date as the previous row but a different saleyard."""
    return ledger.carry_over_suspects(read_table(spark, data_dir, "download_ledger"))


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's status: logged, landed, stored, or logged but missing."""
    return ledger.reconcile_ledger(*_read_ledger_files_and_lots(spark, data_dir))


def plan_refetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reports to refetch because they were logged but never usable, with the cause."""
    return ledger.lost_reports(*_read_ledger_files_and_lots(spark, data_dir))


def download_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often downloads fail, need a retry or never succeed, per saleyard."""
    return attempts.download_reliability(
        read_table(spark, data_dir, "download_attempts")
    )
