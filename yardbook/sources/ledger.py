"""The stored ledger of downloaded reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.dates import month_key, parse_day_first
from yardbook.functions.text import strip
from yardbook.operators.ledger import new_entries
from yardbook.schema import LEDGER
from yardbook.session import run_concurrently
from yardbook.sources.csv_files import read_ledger_csv
from yardbook.sources.editions import uses_editions
from yardbook.sources.stored import StoredTable
from yardbook.storage import exists, materialize


class Ledger(StoredTable):
    """An append-only ledger partitioned by report month. A missing path is treated as empty."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        month = month_key(parse_day_first(strip(F.col("raw_date"))))
        super().__init__(spark, root, LEDGER, month)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Skip the shuffle: there are few months, so each task can write one file per month."""
        return df

    def start_from(self, log: DataFrame) -> None:
        """Seed the ledger with every row of an existing log, unless it already has data."""
        if not self.pieces():
            self.write(log)

    def last_seq(self) -> int:
        """Return the highest ``seq``, or 0, scanning only the last write and later compactions."""
        segments = self.pieces()
        last_write = max(
            (segment.edition.number for segment in segments if not segment.level),
            default=0,
        )
        recent = self.scan(
            segment for segment in segments if segment.edition.number >= last_write
        )
        return recent.agg(F.max("seq")).first()[0] or 0

    def record(self, reports: DataFrame, label: str | None = None) -> DataFrame:
        """Append the ``saved_reports`` that are not in the ledger yet, and return the new rows.

        Only the month partitions of those reports are read.
        """
        reports, last_seq = run_concurrently(
            self.spark, partial(materialize, reports), self.last_seq
        )
        existing = self.read_parts_of(reports, month_key(F.col("report_date")))
        return self.write(new_entries(existing, reports, last_seq), label)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored ``Ledger``, a CSV log or plain Parquet. A missing path is treated as empty."""
    if not exists(spark, path) or uses_editions(spark, path):
        return Ledger(spark, path).read()
    if path.endswith(".csv"):
        return read_ledger_csv(spark, path)
    return spark.read.schema(LEDGER).parquet(path)
