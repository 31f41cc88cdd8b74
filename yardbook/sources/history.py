"""The stored price history: distinct typed lots in Parquet, partitioned by edition and month."""

from collections.abc import Iterable
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.dates import day_key, month_key
from yardbook.functions.text import strip
from yardbook.operators.joins import prefiltered_join
from yardbook.operators.lots import nullify_non_finite
from yardbook.operators.ranges import (
    TableStats,
    bounded_scans,
    bounded_tasks,
    repartition_by_range,
    materialize_in_chunks,
    merge_duplicate_rows,
    estimate_max_rows,
    collect_table_stats,
)
from yardbook.schema import LOT_COLUMNS, LOTS, REPORT_KEY
from yardbook.sources.editions import Edition, iter_committed_editions, uses_editions
from yardbook.sources.stored import Segment, StoredTable
from yardbook.storage import find_paths, materialize, scratch_scope

_MONTH_COLUMN = "report_month"
_SORT_COLUMNS = ("report_date", "saleyard")


def _collect_lot_stats(lots: DataFrame) -> TableStats:
    """Collect table statistics for lots, normalized the same way as for deduplication."""
    return collect_table_stats(
        nullify_non_finite(lots.select(*LOT_COLUMNS)), day_key(F.col("report_date"))
    )


def _deduplicate_lots(
    lots: DataFrame, census: TableStats, existing: DataFrame | None = None
) -> DataFrame:
    """Return the distinct lots not in ``existing``, with a month column and in storage order.

    The statistics in ``census`` must cover both ``lots`` and ``existing``.
    """
    df = nullify_non_finite(lots.select(*LOT_COLUMNS, F.lit(0).alias("known")))
    if existing is not None:
        df = df.unionByName(existing.withColumn("known", F.lit(1)))
    df = df.withColumn(_MONTH_COLUMN, month_key(F.col("report_date")))
    deduplicated = merge_duplicate_rows(
        df, (_MONTH_COLUMN, *_SORT_COLUMNS), "known", census
    )
    return deduplicated.filter("known = 0").drop("known")


def is_history(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` is a history, whose editions replace months, not the whole table."""
    return bool(find_paths(spark, root, f"edition=*/{_MONTH_COLUMN}=*"))


class _MonthPartitionedTable(StoredTable):
    """Lots partitioned by month. A replacement overwrites only the partitions it contains.

    Input is range-partitioned by date and sorted by date and saleyard, so that date filters skip
    files and saleyard filters skip Parquet pages.
    """

    PART = _MONTH_COLUMN
    REPLACES_WHOLE = False

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, LOTS, month_key(F.col("report_date")))

    def store_as_one(self, pieces: Iterable[Segment]) -> Edition:
        """Compact the given segments into one edition, repartitioned by range."""
        lots = self.scan(pieces)
        row_count = lots.count()
        with bounded_scans(self.spark, row_count):
            return self._store(
                repartition_by_range(lots, _SORT_COLUMNS, TableStats(row_count)),
                "merge",
                None,
            )

    def with_part(self, df: DataFrame) -> DataFrame:
        """Add the month column only if missing, so Spark doesn't re-sort lots sorted by it."""
        return df if _MONTH_COLUMN in df.columns else super().with_part(df)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Sort within each range partition, without a shuffle."""
        return df.sortWithinPartitions(_MONTH_COLUMN, *_SORT_COLUMNS)


class History:
    """A price history stored at ``root``. A missing path is treated as an empty history.

    Lots have no primary key: duplicates match on all 14 typed columns under null-safe equality.
    Every change is one atomic edition and reads or rewrites only the affected month partitions.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._months = _MonthPartitionedTable(spark, root)

    def read(self, since: date | None = None) -> DataFrame:
        """Read all lots, or those on or after ``since``, pruning earlier months before listing."""
        if since is None:
            return self._months.read()
        start_month = since.year * 100 + since.month
        recent = self._months.scan(
            segment for segment in self._months.pieces() if segment.part >= start_month
        )
        return recent.filter(F.col("report_date") >= since)

    def added_by(self, label: str) -> DataFrame:
        """Return the lots inserted under ``label`` that have not been compacted yet."""
        segments = self._months.pieces()
        return self._months.scan(
            segment for segment in segments if segment.edition.label == label
        )

    def version(self) -> int:
        """Return the latest committed edition number, or 0 if the history was never written."""
        return next(
            (
                edition.number
                for edition in iter_committed_editions(self.spark, self.root)
            ),
            0,
        )

    def added_after(self, version: int) -> DataFrame | None:
        """Return the lots appended after ``version``, or None if any later write was a rewrite."""
        editions = iter_committed_editions(self.spark, self.root)
        if any(
            edition.mode != "add"
            for edition in takewhile(lambda edition: edition.number > version, editions)
        ):
            return None
        segments = self._months.pieces()
        return self._months.scan(
            segment for segment in segments if segment.edition.number > version
        )

    def same_reports(
        self,
        lots: DataFrame,
        exclude_label: str | None = None,
        census: TableStats | None = None,
    ) -> DataFrame:
        """Return stored lots whose report key is in ``lots``, unless added under ``exclude_label``.

        Only matching dates are read. If ``census`` is not given, the distinct dates are collected
        to the driver; the date range bounds their number.
        """
        segments = self._months.pieces()
        report_date = F.col("report_date")
        if not segments:
            return self._months.scan([])
        day_keys = (
            census.days
            if census
            else lots.agg(F.collect_set(day_key(report_date))).first()[0]
        )
        month_keys = {key // 100 for key in day_keys}
        stored = self._months.scan(
            segment
            for segment in segments
            if segment.part in month_keys
            and not (exclude_label and segment.edition.label == exclude_label)
        )
        date_parts = (
            (key // 10_000, key // 100 % 100, key % 100) for key in day_keys if key
        )
        date_literals = ", ".join(f"make_date{parts}" for parts in date_parts) or "NULL"
        candidates = stored.filter(
            F.expr(f"report_date IN ({date_literals})") | report_date.isNull()
        )
        return prefiltered_join(
            candidates, lots.select(*REPORT_KEY).distinct(), "left_semi"
        )

    def add(self, lots: DataFrame, label: str | None = None) -> None:
        """Append lots that are not already stored. A corrected lot does not replace the original.

        This operation is idempotent. ``lots`` is evaluated more than once.
        """
        stats, existing = _collect_lot_stats(lots), None
        with scratch_scope(self.spark):
            if self.version():
                with bounded_tasks(self.spark, stats.size):
                    existing = materialize(self.same_reports(lots, census=stats))
                stats += _collect_lot_stats(existing)
            with bounded_scans(self.spark, stats.size):
                self._months.commit(
                    _deduplicate_lots(lots, stats, existing), "add", label
                )

    def add_with_repeats(self, lots: DataFrame) -> None:
        """Append missing lots, preserving duplicates in the input (``EXCEPT ALL`` semantics)."""
        lots = nullify_non_finite(lots.select(*LOT_COLUMNS))
        stats = _collect_lot_stats(lots)
        missing = (
            lots.exceptAll(self.same_reports(lots, census=stats))
            if self.version()
            else lots
        )
        # Salt with the partition ID so that heavily duplicated lots are spread across write tasks.
        salted = missing.withColumn("task", F.spark_partition_id())
        if stats.piles:
            # Large groups of duplicates could collide in one range; sampled bounds separate them.
            stats = TableStats(stats.size)
        with bounded_tasks(self.spark, stats.size):
            self._months.commit(
                repartition_by_range(salted, _SORT_COLUMNS, stats), "add"
            )

    def replace_reports(self, lots: DataFrame) -> None:
        """Overwrite the reports in ``lots``, ignoring whitespace around saleyard names.

        Other lots in the affected months are already range-partitioned, so they are copied file by
        file. Only those shuffled by the exact join are repartitioned.
        """

        def restore_range_partitioning(shuffled: DataFrame) -> DataFrame:
            return repartition_by_range(materialize_in_chunks(shuffled), _SORT_COLUMNS)

        report_keys = lots.select(
            strip(F.col("saleyard")).alias("name"), "report_date"
        ).dropna()
        stored = self._months.read_parts_of(lots).withColumn(
            "name", strip(F.col("saleyard"))
        )
        incoming_stats = _collect_lot_stats(lots)
        max_rows = estimate_max_rows(stored) + incoming_stats.size
        with scratch_scope(self.spark), bounded_tasks(self.spark, max_rows):
            unchanged = prefiltered_join(
                stored, report_keys.distinct(), "left_anti", restore_range_partitioning
            ).drop("name")
            incoming = materialize(
                _deduplicate_lots(lots, incoming_stats).drop(_MONTH_COLUMN)
            )
            self._months.replace(unchanged.unionByName(incoming))

    def replace_months(self, lots: DataFrame) -> None:
        """Deduplicate ``lots`` and overwrite the month partitions they belong to."""
        stats = _collect_lot_stats(lots)
        with bounded_scans(self.spark, stats.size):
            self._months.replace(_deduplicate_lots(lots, stats))

    def merge_small_pieces(self) -> None:
        """Compact each month's small segments. Streaming jobs call this after each batch."""
        self._months.merge_small_pieces()

    def superseded_folders(self) -> list[str]:
        """List the obsolete folders that new readers of the history will not open."""
        return self._months.superseded_folders()


def read_lots(spark: SparkSession, path: str, since: date | None = None) -> DataFrame:
    """Read lots from a stored ``History`` or plain Parquet, optionally from ``since`` onward."""
    if uses_editions(spark, path):
        return History(spark, path).read(since)
    lots = spark.read.schema(LOTS).parquet(path)
    return lots.filter(F.col("report_date") >= since) if since else lots
