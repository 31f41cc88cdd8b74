"""Entry point for running a live table's streaming job on the tables in a data directory."""

from typing import Literal

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from yardbook.sources.tables import read_table, read_table_stream
from yardbook.streaming import downloads, prices, reports

LiveTable = Literal[
    "weekly-trend",
    "latest-quotes",
    "report-summaries",
    "favourite-updates",
    "ledger",
    "confirmations",
    "sessions",
]

# Maps each live table to (job, streaming input tables, static input tables).
_JOBS = {
    "weekly-trend": (prices.keep_weekly_trend, ["lots"], []),
    "latest-quotes": (prices.keep_latest_quotes, ["lots"], []),
    "report-summaries": (reports.keep_report_summaries, ["report_files"], []),
    "favourite-updates": (
        reports.keep_favourite_updates,
        ["report_files"],
        ["favourites"],
    ),
    "ledger": (downloads.keep_ledger, ["download_attempts"], []),
    "confirmations": (
        downloads.keep_confirmations,
        ["download_attempts", "report_files"],
        [],
    ),
    "sessions": (downloads.keep_sessions, ["download_attempts"], []),
}


def follow(
    spark: SparkSession,
    keep: LiveTable,
    data_dir: str,
    table: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start the job that updates the live table ``keep`` as Parquet files land in ``data_dir``."""
    job, streaming_tables, static_tables = _JOBS[keep]
    inputs = [read_table_stream(spark, data_dir, name) for name in streaming_tables]
    inputs += [read_table(spark, data_dir, name) for name in static_tables]
    return job(*inputs, table, progress, every=every)
