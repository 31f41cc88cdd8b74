"""Directory listing and scratch storage utilities for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_file_system_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.exists(hadoop_path)


def iter_paths_reversed(
    spark: SparkSession, directory: str, pattern: str
) -> Iterator[str]:
    """Yield paths matching a glob, relative to ``directory``, in reverse sort order.

    Paths are fetched lazily from the JVM. Yields nothing if the directory does not exist.
    """
    file_system, hadoop_path = _get_file_system_and_path(spark, directory)
    if not file_system.isDirectory(hadoop_path):
        return
    matches = file_system.globStatus(hadoop_path.suffix(f"/{pattern}")) or []
    depth = pattern.count("/") + 1
    for index in reversed(range(len(matches))):
        yield "/".join(matches[index].getPath().toString().split("/")[-depth:])


def find_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return sorted glob matches relative to ``directory``, or an empty list if it is missing."""
    return sorted(iter_paths_reversed(spark, directory, pattern))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file.

    Each attempt uses a unique temporary file, so one left by an interrupted job can't block a retry.
    """
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not write {path}")


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="yardbook-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends, or else until the application does.
    """
    scratch_dir = f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_file_system_and_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_scratch_folders.get([]).append(scratch_dir)
    return scratch_dir


def _remove_scratch(spark: SparkSession, scratch_dir: str) -> None:
    file_system, hadoop_path = _get_file_system_and_path(spark, scratch_dir)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this context.

    This keeps scratch data from accumulating in long-running applications such as streaming jobs.
    """
    created_dirs: list[str] = []
    token = _scoped_scratch_folders.set(created_dirs)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for scratch_dir in created_dirs:
            _remove_scratch(spark, scratch_dir)


@contextmanager
def session_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each action within this context.

    By default, shuffle files remain until garbage collection, so a multi-step job needs enough disk
    for all of them at once.
    """
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def materialize(
    rows: DataFrame, partition_by: str | None = None, rows_per_file: int | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet in shared scratch storage and read it back.

    This truncates lineage in a way that survives executor loss. It also gives the planner accurate
    size statistics, so joins broadcast the result when it is under the session's broadcast
    threshold and otherwise shuffle it with skew handling.
    """
    spark = rows.sparkSession
    scratch_dir = scratch_folder(spark, "stage")
    writer = (
        rows.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else rows.write
    )
    writer.parquet(scratch_dir, mode="append", partitionBy=partition_by)
    materialized = spark.read.schema(rows.schema).parquet(scratch_dir)
    _materialized_paths[materialized] = scratch_dir
    return materialized


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files backing ``materialize`` results. They cannot be read afterwards."""
    for df in dfs:
        _remove_scratch(df.sparkSession, _materialized_paths.pop(df))


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)
