"""Batch and streaming readers that apply each input table's declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from yardbook import schema
from yardbook.sources.csv_files import read_favourites_csv

SCHEMAS = {
    "lots": schema.LOTS,
    "regional_lots": schema.LOTS,
    "report_files": schema.DELIVERIES,
    "combined_lines": schema.TEXT_LINES,
    "report_catalog": schema.CATALOG,
    "download_ledger": schema.LEDGER,
    "download_attempts": schema.ATTEMPTS,
    "favourites": schema.favourites_schema(),
    "dashboard_requests": schema.REQUESTS,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a file stream reader limited to ``files_per_batch`` files per micro-batch.

    Overrides ``maxFileAge`` because by default Spark skips files more than a week older than the
    newest one, which often includes backfilled files.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a table from the data directory. The table must be a directory of Parquet files."""
    reader = file_stream(spark, files_per_batch).schema(SCHEMAS[table_name])
    return reader.parquet(table_path(data_dir, table_name))


def is_parquet(path: str) -> bool:
    """Return whether the path has a ``.parquet`` suffix, ignoring trailing slashes."""
    return path.rstrip("/").endswith(".parquet")


def read_favourites(spark: SparkSession, path: str) -> DataFrame:
    """Read favourites from Parquet or CSV, inferring the number of favourite columns."""
    if not is_parquet(path):
        return read_favourites_csv(spark, path)
    num_slots = sum(
        name.startswith("favourite_") for name in spark.read.parquet(path).columns
    )
    return spark.read.schema(schema.favourites_schema(num_slots)).parquet(path)
