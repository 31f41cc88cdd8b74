"""Live tables built from the download attempt log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardbook.functions.dates import SECONDS_PER_DAY, time_bucket, utc_day
from yardbook.operators.attempts import (
    LANDING_TIMEOUT_SECONDS,
    activity_spans,
    confirm_downloads,
    is_saved,
    merge_sessions,
    saved_reports,
)
from yardbook.operators.joins import join_on
from yardbook.sources.ledger import Ledger
from yardbook.sources.stored import KeyedTable, StoredTable
from yardbook.storage import materialize
from yardbook.streaming.batches import start_foreach_batch, is_replay, upsert_each_batch

# Save events have an attempt_id; delivery events have a delivery_id.
_EVENTS_SCHEMA = "file_name string, at timestamp, attempt_id bigint, delivery_id bigint"
_COUNTED_ATTEMPTS_SCHEMA = "attempt_id bigint, saleyard string, attempted_at timestamp, outcome string, batch string"


def _week_partition(timestamp_col: Column | str) -> Column:
    """Return the weekly partition key for a timestamp."""
    return time_bucket(timestamp_col, 7 * SECONDS_PER_DAY)


def keep_ledger(
    attempts: DataFrame, ledger: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Record each saved report in the ledger once. Batch replays are idempotent."""
    ledger_table = Ledger(attempts.sparkSession, ledger)

    def process_batch(batch: DataFrame, label: str) -> None:
        ledger_table.record(saved_reports(batch), label)

    return start_foreach_batch(attempts, progress, process_batch, every)


def _confirmation_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = (
        "attempt_id bigint, file_name string, attempted_at timestamp, "
        "delivery_id bigint, landed_at timestamp"
    )
    return KeyedTable(spark, f"{root}/confirmations", schema, ["attempt_id"])


def _time_bounds(df: DataFrame, timestamp_col: str) -> tuple[Column, Column]:
    """Return the minimum and maximum timestamps as literals, so scans can use file skipping."""
    micros = F.unix_micros(timestamp_col)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).first()
    return F.timestamp_micros(F.lit(min_micros or 0)), F.timestamp_micros(
        F.lit(max_micros or 0)
    )


def _rematch_affected_saves(
    new_events: DataFrame, events_table: StoredTable, seconds: int
) -> DataFrame:
    """Recompute confirmations for saves that are in ``new_events`` or could be confirmed by one."""
    min_time, max_time = _time_bounds(new_events, "at")
    event_time = F.col("at")
    timeout = F.make_dt_interval(secs=F.lit(seconds))
    weeks = F.explode(
        F.sequence(
            _week_partition(event_time - timeout),
            _week_partition(event_time + timeout * 2),
        )
    )
    events_in_range = events_table.read_parts_of(new_events, weeks).filter(
        event_time.between(min_time - timeout, max_time + timeout)
    )
    candidates = join_on(
        events_in_range,
        new_events.select("file_name").distinct(),
        ["file_name"],
        "left_semi",
    )
    # Exclude saves far from every new event: their deliveries may be in partitions that weren't read.
    bucket = time_bucket(event_time, seconds)
    affected_buckets = new_events.select(
        "file_name", F.explode(F.array(bucket - 1, bucket)).alias("slot")
    ).distinct()
    saves = candidates.filter(
        F.col("attempt_id").isNotNull() & (event_time <= max_time)
    ).withColumn("slot", bucket)
    saves = join_on(saves, affected_buckets, ["file_name", "slot"], "left_semi")
    deliveries = candidates.filter(F.col("delivery_id").isNotNull())
    return confirm_downloads(
        saves.select(
            "attempt_id", "file_name", event_time.alias("attempted_at")
        ).distinct(),
        deliveries.select("delivery_id", "file_name", event_time.alias("landed_at")),
        seconds,
    )


def keep_confirmations(
    attempts: DataFrame,
    deliveries: DataFrame,
    table: str,
    progress: str,
    seconds: int = LANDING_TIMEOUT_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Match each saved download to the first delivery of its file within ``seconds``.

    A save is written immediately as unconfirmed and updated when a matching delivery arrives,
    however late. A stream-stream outer join could do neither without dropping late rows.
    """
    spark = attempts.sparkSession
    events_table = StoredTable(
        spark, f"{table}/events", _EVENTS_SCHEMA, _week_partition("at")
    )
    save_events = attempts.filter(is_saved()).select(
        "file_name", F.col("attempted_at").alias("at"), "attempt_id"
    )
    delivery_events = deliveries.select(
        "file_name", F.col("landed_at").alias("at"), "delivery_id"
    )

    def compute_updates(batch: DataFrame, label: str) -> DataFrame:
        # A restart can write a batch's events twice, but duplicates don't affect matching.
        new_events = events_table.write(batch.distinct(), label)
        return _rematch_affected_saves(new_events, events_table, seconds)

    events = save_events.unionByName(delivery_events, allowMissingColumns=True)
    return upsert_each_batch(
        events, _confirmation_table(spark, table), progress, every, compute_updates
    )


def read_confirmations(spark: SparkSession, table: str) -> DataFrame:
    """Read the output of ``keep_confirmations``. Unconfirmed saves have a null ``delivery_id``."""
    return _confirmation_table(spark, table).read()


def _session_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = (
        "saleyard string, day date, first_at timestamp, last_at timestamp, "
        "attempts bigint, saved bigint"
    )
    return KeyedTable(
        spark,
        f"{root}/sessions",
        schema,
        ["saleyard", "day"],
        _week_partition("first_at"),
    )


def keep_sessions(
    attempts: DataFrame, table: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize download attempts by saleyard, ending a session at a gap of over ten minutes.

    A late attempt can merge two sessions. Stored sessions are split at midnight UTC, so a batch
    replaces only the affected saleyards and days, and ``read_sessions`` merges them again. Spark's
    session windows would either need a watermark or rewrite every session on each batch.
    """
    spark = attempts.sparkSession
    sessions_table = _session_table(spark, table)
    attempts_table = StoredTable(
        spark,
        f"{table}/attempts",
        _COUNTED_ATTEMPTS_SCHEMA,
        _week_partition("attempted_at"),
    )

    def compute_updates(batch: DataFrame, label: str) -> DataFrame:
        batch_attempts = batch.distinct().withColumn("batch", F.lit(label))
        if not is_replay(attempts_table, label):
            batch_attempts = attempts_table.write(batch_attempts, label)
        # Duplicate attempts share a timestamp, so only this batch's time range needs checking.
        # Exclude the current label so that a replayed batch isn't deduplicated against itself.
        in_time_range = F.col("attempted_at").between(
            *_time_bounds(batch_attempts, "attempted_at")
        )
        seen_attempts = attempts_table.read_parts_of(batch_attempts).filter(
            in_time_range & (F.col("batch") != label)
        )
        spans = activity_spans(
            batch_attempts.join(seen_attempts, "attempt_id", "left_anti")
        )
        spans = materialize(spans.withColumn("day", utc_day("first_at")))
        return merge_sessions(
            sessions_table.read(spans).unionByName(spans), within=sessions_table.key
        )

    attempt_events = attempts.select(
        "attempt_id", "saleyard", "attempted_at", "outcome"
    )
    return upsert_each_batch(
        attempt_events, sessions_table, progress, every, compute_updates
    )


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Read the sessions written by ``keep_sessions``, merging those split at midnight UTC."""
    return merge_sessions(_session_table(spark, table).read())
