"""Size-bounded range partitioning and sort-based deduplication.

A plain ``distinct`` first builds a hash table of everything a task scans. When most rows are
unique, that saves nothing and takes many times the file size in memory. Here the rows are shuffled
first, with the task count scaled to the row count. A single sort then both groups duplicates and
puts the rows in storage order, so a task holds each of its rows only once.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from itertools import accumulate
from math import ceil
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.storage import materialize, session_setting

ROWS_PER_TASK = 500_000

_SHARD, _SHARDS = "_shard", 2**16
_SAMPLED_PER_TASK, _SAMPLED_PER_PILE = 100, 10
_SHUFFLE_BYTES_PER_TASK = "16m"


@dataclass(frozen=True)
class TableStats:
    """Statistics used to partition a table. Only ``size``, the row count, is required.

    ``days`` counts the rows per value of ``day``, a non-null number that increases with the
    partitioning order. Its cardinality is bounded by the number of calendar days. ``piles`` holds
    the ``digest`` of each hot key: a row whose duplicates would fill a tenth of a task.
    """

    size: int
    day: Column | None = None
    days: Counter[int] = field(default_factory=Counter)
    digest: Column | None = None
    piles: frozenset[int] = frozenset()

    def __add__(self, other: Self) -> Self:
        size = self.size + other.size
        days = self.days + other.days
        return replace(self, size=size, days=days, piles=self.piles | other.piles)


def collect_table_stats(df: DataFrame, day: Column | None = None) -> TableStats:
    """Count rows, per ``day`` if given, and detect hot keys in the same pass.

    Hot keys are found by sampling, about ten per task at most. Unsampled rows are only counted.
    """
    row_hash = F.xxhash64(*df.columns)
    is_sampled = F.rand(seed=0) < _SAMPLED_PER_TASK / ROWS_PER_TASK
    group_cols = {
        "_day": F.lit(0) if day is None else day,
        "_digest": F.when(is_sampled, row_hash),
    }
    hash_counts = df.withColumns(group_cols).groupBy(*group_cols).count()
    hot_hash = F.when(F.col("count") >= _SAMPLED_PER_PILE, F.col("_digest"))
    day_stats = (
        hash_counts.groupBy("_day")
        .agg(F.sum("count"), F.collect_list(hot_hash))
        .collect()
    )
    day_counts = Counter({day_number: size for day_number, size, _ in day_stats})
    hot_hashes = frozenset(value for *_, hashes in day_stats for value in hashes)
    return TableStats(day_counts.total(), day, day_counts, row_hash, hot_hashes)


def fits_one_task(size: int) -> bool:
    """Return whether ``size`` rows fit in one task, so partitioning can be left to Spark."""
    return size <= ROWS_PER_TASK


def count_up_to_task_limit(df: DataFrame) -> int:
    """Count stored rows, stopping at ``ROWS_PER_TASK + 1``, which is enough for ``fits_one_task``."""
    return df.coalesce(1).limit(ROWS_PER_TASK + 1).count()


def estimate_max_rows(stored_df: DataFrame) -> int:
    """Estimate the maximum row count of files that each hold at most one range partition.

    Small inputs are counted exactly. With this size, ``bounded_scans`` gives a task one file, or
    several with a small combined size.
    """
    capped_count = count_up_to_task_limit(stored_df)
    if fits_one_task(capped_count):
        return capped_count
    return max(capped_count, len(stored_df.inputFiles()) * ROWS_PER_TASK)


def _task_count(spark: SparkSession, size: int) -> int:
    return max(ceil(size / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def _ensure_parallelism(
    spark: SparkSession, setting: str, size: int
) -> AbstractContextManager[None]:
    """Temporarily raise a partition-count setting to suit ``size`` rows. It is never lowered."""
    if fits_one_task(size) or _task_count(spark, size) <= int(
        spark.conf.get(setting) or 0
    ):
        return nullcontext()
    return session_setting(spark, setting, str(_task_count(spark, size)))


def bounded_scans(spark: SparkSession, size: int) -> AbstractContextManager[None]:
    """Return a context that splits scans of ``size`` rows into tasks of about ``ROWS_PER_TASK``.

    Spark splits files by compressed size, and one split can hold ten million lots. A task keeps
    them all in memory if it sorts or groups them, or shuffles them to over 200 partitions.
    """
    return _ensure_parallelism(spark, "spark.sql.files.minPartitionNum", size)


@contextmanager
def bounded_tasks(spark: SparkSession, size: int) -> Iterator[None]:
    """Apply ``bounded_scans``, and size shuffle partitions for joins and aggregations similarly.

    By default, shuffles are capped at the session's partition count, regardless of row count.
    """
    if fits_one_task(size):
        yield
        return
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with (
        bounded_scans(spark, size),
        _ensure_parallelism(spark, "spark.sql.shuffle.partitions", size),
        session_setting(spark, advisory_size_key, _SHUFFLE_BYTES_PER_TASK),
    ):
        yield


def materialize_in_chunks(df: DataFrame) -> DataFrame:
    """Materialize rows in files that each fit a task, since Spark cannot split a row group."""
    return materialize(df, rows_per_file=ROWS_PER_TASK)


def repartition_by_key(df: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Hash-partition by ``key``, about ``ROWS_PER_TASK`` rows each. Small inputs are unchanged."""
    return (
        df
        if fits_one_task(size)
        else df.repartition(_task_count(df.sparkSession, size), *key)
    )


def _assign_range_ids(df: DataFrame, census: TableStats, num_ranges: int) -> DataFrame:
    """Replace each row's shard with the ID of an equal-sized range, using cumulative day counts.

    The shard gives a row's position within its day, so a large day spans as many ranges as it fills.
    """
    day_numbers, row_counts = zip(*sorted(census.days.items()))
    offsets = list(accumulate(row_counts[:-1], initial=0))
    day_offsets = pa.table(
        {"_day": day_numbers, "_size": row_counts, "_start": offsets}
    )
    position = F.col("_start") + F.col("_size") * F.col(_SHARD) / _SHARDS
    return (
        df.withColumn("_day", census.day)
        .join(F.broadcast(df.sparkSession.createDataFrame(day_offsets)), "_day", "left")
        .withColumn(_SHARD, F.floor(position * num_ranges / census.size).cast("int"))
        .select(df.columns)
    )


def _partition_rows(
    df: DataFrame, order: Sequence[Column | str], census: TableStats
) -> DataFrame:
    """Range-partition rows. For large inputs, day counts avoid Spark's extra scan for boundaries."""
    if fits_one_task(census.size):
        return df.repartitionByRange(*order)
    num_partitions = _task_count(df.sparkSession, census.size)
    if census.day is None:
        return df.repartitionByRange(num_partitions, *order)
    return _assign_range_ids(df, census, num_partitions).repartitionById(
        num_partitions, _SHARD
    )


def repartition_by_range(
    df: DataFrame, order: Sequence[str], census: TableStats | None = None
) -> DataFrame:
    """Range-partition evenly by ``order``, with at most about ``ROWS_PER_TASK`` rows per partition.

    Ties in ``order`` are broken by a hash of the whole row. The statistics in ``census`` may cover
    more rows than ``df``. If they include day counts, the day alone orders the ranges. Without
    statistics, Spark uses the session's partition count and coalesces small partitions.
    """
    row_hash = F.xxhash64(*df.columns)
    sharded = df.withColumn(_SHARD, row_hash.bitwiseAND(_SHARDS - 1))
    return _partition_rows(sharded, [*order, row_hash], census or TableStats(0)).drop(
        _SHARD
    )


def _preaggregate_hot_keys(
    df: DataFrame, key: Sequence[str], weight_col: str, census: TableStats
) -> DataFrame:
    """Pre-aggregate hot keys to avoid shuffle skew. Any missing from ``census`` are merged later."""
    row_hash = census.digest
    hot_hashes = sorted(census.piles)
    if not hot_hashes:
        return df
    merged = (
        df.filter(row_hash.isin(hot_hashes))
        .groupBy(*key)
        .agg(F.sum(weight_col).alias(weight_col))
    )
    return df.filter(~row_hash.isin(hot_hashes)).unionByName(merged)


def merge_duplicate_rows(
    df: DataFrame,
    order: Sequence[str],
    weight_col: str,
    census: TableStats | None = None,
) -> DataFrame:
    """Deduplicate rows, summing ``weight_col`` and comparing all other columns null-safely.

    The result is partitioned as in ``repartition_by_range`` and sorted by ``order`` within each
    partition, after a single shuffle. ``df`` is read more than once, so it should be cheap to scan.
    Statistics are collected unless ``census`` is given. If it has day counts, the day alone orders
    the ranges.
    """
    key = [name for name in df.columns if name != weight_col]
    census = census or collect_table_stats(df.select(*key))
    if not fits_one_task(census.size):
        df = _preaggregate_hot_keys(df, key, weight_col, census)
    # Adding zero normalizes -0.0 to 0.0.
    zeros = {
        name: F.lit(0).cast(dtype)
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    df = df.withColumns({name: F.col(name) + zero for name, zero in zeros.items()})
    sharded = df.withColumn(_SHARD, F.xxhash64(*key).bitwiseAND(_SHARDS - 1))
    # Including the shard in the window key tells Spark that duplicates are already co-located.
    dedup_window = Window.partitionBy(*dict.fromkeys([*order, *key, _SHARD])).orderBy(
        _SHARD
    )
    full_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summed = _partition_rows(sharded, [*order, _SHARD], census).select(
        *key,
        F.sum(weight_col).over(full_window).alias(weight_col),
        F.row_number().over(dedup_window).alias("_copy"),
    )
    return summed.filter("_copy = 1").drop("_copy")
