"""Streaming jobs backfilled from stored tables. Each query returns its job's output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.operators.ledger import logged_reports
from yardbook.plans.acquisition.queries import writable_ledger
from yardbook.schema import REPORT_KEY
from yardbook.sources.history import History
from yardbook.sources.ledger import Ledger
from yardbook.sources.tables import SCHEMAS, read_table, table_path
from yardbook.storage import scratch_folder
from yardbook.streaming import downloads, prices, reports
from yardbook.streaming.batches import replay


def _replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def _new_table_and_checkpoint_paths(spark: SparkSession) -> tuple[str, str]:
    """Return new paths for a stream's output table and checkpoint."""
    base_dir = scratch_folder(spark, "live")
    return f"{base_dir}/table", f"{base_dir}/progress"


def stream_ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history incrementally from the new lots in each incoming report."""
    history_path, checkpoint_path = _new_table_and_checkpoint_paths(spark)
    files = _replay_table(spark, data_dir, "report_files")
    rejected_path = scratch_folder(spark, "rejected")
    reports.start_history_stream(
        files, history_path, rejected_path, checkpoint_path
    ).awaitTermination()
    return History(spark, history_path).read()


def stream_report_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each report's summary averages whenever a newer file for it arrives."""
    output_path, checkpoint_path = _new_table_and_checkpoint_paths(spark)
    files = _replay_table(spark, data_dir, "report_files")
    reports.keep_report_summaries(
        files, output_path, checkpoint_path
    ).awaitTermination()
    return reports.read_report_summaries(spark, output_path)


def stream_favourite_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the reports received per user and favourite saleyard."""
    output_path, checkpoint_path = _new_table_and_checkpoint_paths(spark)
    files = _replay_table(spark, data_dir, "report_files")
    favourites = read_table(spark, data_dir, "favourites")
    reports.keep_favourite_updates(
        files, favourites, output_path, checkpoint_path
    ).awaitTermination()
    return reports.read_favourite_updates(spark, output_path)


def stream_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update weekly averages per category and band as lots arrive."""
    output_path, checkpoint_path = _new_table_and_checkpoint_paths(spark)
    prices.keep_weekly_trend(
        _replay_table(spark, data_dir, "lots"), output_path, checkpoint_path
    ).awaitTermination()
    return prices.read_weekly_trend(spark, output_path)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest price per saleyard, category and band; backfill never overwrites it."""
    output_path, checkpoint_path = _new_table_and_checkpoint_paths(spark)
    prices.keep_latest_quotes(
        _replay_table(spark, data_dir, "lots"), output_path, checkpoint_path
    ).awaitTermination()
    return prices.read_latest_quotes(spark, output_path)


def stream_record_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the download log into the ledger and return its reports; ``is_new`` flags additions."""
    ledger = Ledger(spark, writable_ledger(spark, data_dir))
    is_new = (F.col("seq") > ledger.last_seq()).alias("is_new")
    attempts = _replay_table(spark, data_dir, "download_attempts")
    downloads.keep_ledger(
        attempts, ledger.root, scratch_folder(spark, "live")
    ).awaitTermination()
    return logged_reports(ledger.read()).select(*REPORT_KEY, is_new)


def stream_confirm_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each successful download to its landed file, with nulls if no file arrived."""
    output_path, checkpoint_path = _new_table_and_checkpoint_paths(spark)
    attempts = _replay_table(spark, data_dir, "download_attempts")
    file_schema = "delivery_id bigint, file_name string, landed_at timestamp"
    files = replay(spark, table_path(data_dir, "report_files"), file_schema)
    downloads.keep_confirmations(
        attempts, files, output_path, checkpoint_path
    ).awaitTermination()
    return downloads.read_confirmations(spark, output_path)


def stream_download_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise download attempts per saleyard, with each session's duration and download totals."""
    output_path, checkpoint_path = _new_table_and_checkpoint_paths(spark)
    attempts = _replay_table(spark, data_dir, "download_attempts")
    downloads.keep_sessions(attempts, output_path, checkpoint_path).awaitTermination()
    return downloads.read_sessions(spark, output_path)
