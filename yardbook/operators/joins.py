"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.evaluation import evaluate_once

MOST_BROADCAST_ENTRIES = 1_000_000
SIEVE_WORDS = 2**19


def broadcast_if_small(df: DataFrame, num_entries: int) -> DataFrame:
    """Add a broadcast hint if ``num_entries`` is small, assuming a few dozen bytes per entry.

    Use this when the other side has wide rows, such as full texts, where avoiding a shuffle pays
    off well beyond the session's broadcast threshold. Larger joins are planned as usual.
    """
    return F.broadcast(df) if num_entries <= MOST_BROADCAST_ENTRIES else df


def join_on(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on the named columns.

    Prefer this to a plain join when joining to an aggregate over the same key. A plain join reuses
    the aggregate's partitioning, which stops adaptive execution from splitting a hot key. Null-safe
    keys give each side its own exchange, so Spark can broadcast ``right`` if it turns out small
    and split the skewed partitions of ``left`` if it doesn't.
    """
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prefiltered_join(
    df: DataFrame,
    keys: DataFrame,
    how: Literal["left_semi", "left_anti"],
    repartition: Callable[[DataFrame], DataFrame] = lambda shuffled: shuffled,
) -> DataFrame:
    """Perform an exact null-safe semi or anti join, shuffling only rows that pass a Bloom filter.

    ``keys`` holds only the join columns, with the same types as in ``df``. Its Bloom filter of at
    most ``SIEVE_WORDS`` words is broadcast regardless of key count. The false positive rate is
    about 1% at three million keys and rises beyond that. Both sides are read more than once.

    ``repartition`` is applied to the shuffled part of the result. The rest keeps its partitioning.
    """
    key_hash = F.col("_digest")
    hash_columns = {"_digest": F.xxhash64(*keys.columns)}
    word_index = key_hash.bitwiseAND(SIEVE_WORDS - 1)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = (
        keys.withColumns(hash_columns)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    # Without ``evaluate_once``, Catalyst would push the exact join below the filter.
    flagged = (
        df.withColumns(hash_columns)
        .join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .select(
            *df.columns,
            evaluate_once(_passes=F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)),
        )
    )
    joined = repartition(
        join_on(flagged.filter("_passes").drop("_passes"), keys, keys.columns, how)
    )
    if how == "left_anti":
        joined = joined.unionByName(flagged.filter("NOT _passes").drop("_passes"))
    return joined


def sharded_join(
    queries: DataFrame,
    facts: DataFrame,
    key: Sequence[str],
    query_id_col: str,
    askers_per_shard: int = 64,
) -> DataFrame:
    """Perform a null-safe many-to-many inner join, salted to balance work by output size.

    Adaptive execution measures a join's input, so it misses a key that is small on both sides but
    produces a huge output. Each key's queries are hashed into shards of about ``askers_per_shard``
    rows, and its facts are replicated to each shard. Keys with few queries are not replicated.
    """
    shard_counts = queries.groupBy(*key).agg(
        F.ceil(F.count("*") / askers_per_shard).alias("_shards")
    )
    # An explicit partition count stops Spark from coalescing small partitions.
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = join_on(df, shard_counts, key).withColumn("_shard", salt)
        salted_key = F.struct(*key, "_shard").alias("_meeting")
        return salted.select(*df.columns, salted_key).repartition(
            num_partitions, "_meeting"
        )

    salted_queries = salt_and_repartition(
        queries, F.pmod(F.xxhash64(query_id_col), F.col("_shards"))
    ).drop(*key)
    replicated_facts = salt_and_repartition(
        facts, F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    )
    return replicated_facts.join(salted_queries, "_meeting").drop("_meeting")
