"""Row numbers, running totals and lag over groups too large for one task.

A standard window function sends a whole group, or a whole table, to one task. These operators
range-partition by the sort order and compute within each *group partition*, the rows of one group
in one range. Only one summary row per group partition goes through the cross-partition window. The
ranges are materialized first, so that both steps and any retried task see the same boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yardbook.operators.joins import join_on
from yardbook.storage import materialize

_GROUP = "_group"
_RANGE = "_range"
_PLACE = "_place"
_PARTITION_KEY = [_GROUP, _RANGE]


def _materialize_ordered_partitions(
    df: DataFrame, within: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Materialize rows with their group, partition ID and a consecutive index per partition."""
    sorted_df = df.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order
    )
    helper_cols = {
        _GROUP: F.struct(*within) if within else F.lit(0),
        _RANGE: F.spark_partition_id(),
        _PLACE: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(helper_cols))


def _within_partition_window() -> WindowSpec:
    return Window.partitionBy(_PARTITION_KEY).orderBy(_PLACE)


def _across_partitions_window() -> WindowSpec:
    return Window.partitionBy(_GROUP).orderBy(_RANGE)


def _partition_offset(subtotal_col: str) -> Column:
    preceding_window = _across_partitions_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.coalesce(F.sum(subtotal_col).over(preceding_window), F.lit(0))


def number_rows(
    df: DataFrame, output_col: str, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of each group from 1, without gaps, in ``order``."""
    partitioned = _materialize_ordered_partitions(df, within, order)
    offset = _partition_offset("_rows") - F.col("_first") + 1
    offsets = (
        partitioned.groupBy(_PARTITION_KEY)
        .agg(F.count("*").alias("_rows"), F.min(_PLACE).alias("_first"))
        .select(*_PARTITION_KEY, offset.alias("_offset"))
    )
    row_number = F.col(_PLACE) + F.col("_offset")
    return join_on(partitioned, offsets, _PARTITION_KEY, "left").select(
        *df.columns, row_number.alias(output_col)
    )


def running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of a non-null ``value_col`` per group, in ``order``."""
    partitioned = _materialize_ordered_partitions(df, within, order)
    offsets = (
        partitioned.groupBy(_PARTITION_KEY)
        .agg(F.sum(value_col).alias("_subtotal"))
        .select(*_PARTITION_KEY, _partition_offset("_subtotal").alias("_offset"))
    )
    local_sums = partitioned.withColumn(
        "_inside", F.sum(value_col).over(_within_partition_window())
    )
    total = F.col("_offset") + F.col("_inside")
    return join_on(local_sums, offsets, _PARTITION_KEY, "left").select(
        *df.columns, total.alias(output_col)
    )


def with_previous(
    df: DataFrame,
    lag_cols: Sequence[str],
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``: a struct of ``lag_cols`` from the group's preceding row, or null."""
    partitioned = _materialize_ordered_partitions(df, within, order)
    row = F.struct(*lag_cols)
    boundary_rows = (
        partitioned.groupBy(_PARTITION_KEY)
        .agg(F.max_by(row, _PLACE).alias("_last"))
        .select(
            *_PARTITION_KEY,
            F.lag("_last").over(_across_partitions_window()).alias("_handed_on")
        )
        .filter(F.col("_handed_on").isNotNull())
    )
    lagged = partitioned.withColumn(
        "_inside", F.lag(row).over(_within_partition_window())
    )
    previous = F.coalesce("_inside", "_handed_on").alias("previous")
    return join_on(lagged, boundary_rows, _PARTITION_KEY, "left").select(
        *df.columns, previous
    )
