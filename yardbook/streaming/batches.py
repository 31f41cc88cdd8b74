"""Helpers for writing streams to stored tables and replaying stored tables as streams.

These streams have no watermarks because reports can arrive a year late and must still be included.
"""

import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardbook.sources.stored import KeyedTable, StoredTable
from yardbook.sources.tables import file_stream
from yardbook.storage import read_text_file, scratch_folder, scratch_scope


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` with each micro-batch and its label.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise, it
    processes all available data and terminates. In both cases it resumes from the ``checkpoint``
    directory, and an interrupted batch is replayed with the same label. Labels contain the batch
    ID and the query ID from the checkpoint metadata.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            read_text_file(batch.sparkSession, f"{checkpoint}/metadata")
        )["id"]
        with scratch_scope(batch.sparkSession):
            handler(batch, f"batch-{batch_id}-of-{query_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def is_replay(table: StoredTable, label: str) -> bool:
    """Return whether ``label`` matches the last batch committed to the table.

    Raises ValueError if a different query wrote the table. A new checkpoint resets batch IDs and
    rereads all input, so its batches could neither be detected as replays nor applied safely.
    """
    last_label = table.last_label()
    if last_label and last_label.partition("-of-")[2] != label.partition("-of-")[2]:
        raise ValueError(
            f"{table.root} is kept by a stream with another progress folder"
        )
    return last_label == label


def upsert_each_batch(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    interval: str | None,
    compute_updates: Callable[[DataFrame, str], DataFrame] = lambda batch, label: batch,
) -> StreamingQuery:
    """Upsert the result of ``compute_updates`` into the table exactly once per micro-batch.

    Each batch commits one table version, so replays are detected by label. The table and the
    ``checkpoint`` directory must always be used together.
    """

    def upsert_batch(batch: DataFrame, label: str) -> None:
        if is_replay(table, label):
            # The batch must still be evaluated so that stateful operators commit their state.
            batch.write.format("noop").mode("append").save()
        else:
            table.write(compute_updates(batch, label), label)

    return start_foreach_batch(stream, checkpoint, upsert_batch, interval)


def heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that emits one row per trigger, for jobs that poll for their own input."""
    return spark.readStream.format("rate-micro-batch").options(rowsPerBatch=1).load()


def replay(
    spark: SparkSession, path: str, schema: str, num_batches: int = 3
) -> DataFrame:
    """Stream a Parquet table in about ``num_batches`` micro-batches to backfill a live table.

    The table is read in place unless it has too few files, in which case it is first split into
    smaller files in scratch storage.
    """
    df = spark.read.schema(schema).parquet(path)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        path = scratch_folder(spark, "replay")
        # Split files within each partition so that every batch keeps the original read parallelism.
        max_partition_rows = (
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        rows_per_file = math.ceil((max_partition_rows or 1) / num_batches)
        df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(path)
        num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return (
        file_stream(spark, math.ceil(num_files / num_batches))
        .schema(schema)
        .parquet(path)
    )
