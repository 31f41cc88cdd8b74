"""Helpers for creating Spark sessions and running independent actions concurrently.

The library gives the same results on any session; these settings only affect performance.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Data can be heavily skewed by saleyard, so splitting a hot key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default timestamp encoding has no Parquet statistics, which prevents file pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def cluster_session(app_name: str = "yardbook") -> SparkSession:
    """Get or create a session whose master and resource settings come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def local_session(
    cores: int | str = "*", partitions: int = 8, memory: str = "8g"
) -> SparkSession:
    """Get or create a local-mode session sized for tables of up to a few gigabytes."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("yardbook").master(f"local[{cores}]")
    return builder.config(map=SETTINGS | local_settings).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs can use otherwise idle cores.

    Waits for all of them and returns their results in order, or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
