"""Live tables built from a stream of landed report files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardbook.functions.dates import month_key
from yardbook.functions.metrics import METRICS, lot_total_aggs, averages_from_totals
from yardbook.jobs.ingest import ParsedFiles
from yardbook.jobs.sweep import Sweeper
from yardbook.operators.extract import accepted, extract_lots
from yardbook.operators.favourites import followed_saleyards
from yardbook.schema import REPORT_KEY
from yardbook.session import run_concurrently
from yardbook.sources.history import History
from yardbook.sources.landing import watch_landing
from yardbook.sources.stored import KeyedTable
from yardbook.sources.tables import is_parquet
from yardbook.storage import materialize
from yardbook.streaming.batches import (
    start_foreach_batch,
    heartbeat_stream,
    upsert_each_batch,
)


def rejected_files(spark: SparkSession, table: str) -> KeyedTable:
    """Return the table of files rejected by ``start_history_stream``, with rejection reasons."""
    schema = "delivery_id bigint, file_name string, landed_at timestamp, reason string"
    return KeyedTable(spark, table, schema, ["delivery_id"])


def start_history_stream(
    deliveries: DataFrame,
    history: str,
    rejected: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each batch's new lots to the history table and record invalid files in ``rejected``.

    Lots are deduplicated against the matching month partitions, so the stream is stateless and
    batch replays are idempotent.
    """
    spark = deliveries.sparkSession
    history_table = History(spark, history)

    def process_batch(batch: DataFrame, label: str) -> None:
        parsed = ParsedFiles.of(batch)
        run_concurrently(
            spark,
            lambda: parsed.add_to(history_table, label),
            lambda: rejected_files(spark, rejected).write(parsed.rejected, label),
        )
        history_table.merge_small_pieces()

    return start_foreach_batch(deliveries, progress, process_batch, every)


def watch_reports(
    spark: SparkSession,
    landing: str,
    history: str,
    progress: str,
    out: str,
    every: str | None = None,
    archive: str | None = None,
) -> StreamingQuery:
    """Ingest reports from ``landing`` into the history table, recording rejects under ``out``.

    A directory of raw files is polled on every trigger and ingested if any file is new or modified.
    Its accepted files are archived to ``archive``, which defaults to a subdirectory of the
    ``progress`` checkpoint directory.
    """
    if is_parquet(landing):
        deliveries = watch_landing(spark, landing)
        return start_history_stream(
            deliveries, history, f"{out}/rejected", progress, every
        )
    sweeper = Sweeper(spark, landing, archive or f"{progress}/archive", history, out)

    def poll_landing_dir(heartbeat: DataFrame, label: str) -> None:
        if sweeper.has_news():
            sweeper.make_pass()

    return start_foreach_batch(
        heartbeat_stream(spark), progress, poll_landing_dir, every
    )


def _summary_table(spark: SparkSession, root: str) -> KeyedTable:
    metric_fields = ", ".join(f"{name} double" for name in ("heads", *METRICS))
    schema = (
        "saleyard string, report_date date, landed_at timestamp, delivery_id bigint, "
        f"lot_count bigint, {metric_fields}"
    )
    return KeyedTable(spark, root, schema, REPORT_KEY, month_key(F.col("report_date")))


def keep_report_summaries(
    deliveries: DataFrame, table: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each report's summary averages, computed from its most recently landed file."""
    summaries_table = _summary_table(deliveries.sparkSession, table)
    order_cols = ["landed_at", "delivery_id"]

    def compute_updates(batch: DataFrame, label: str) -> DataFrame:
        totals = (
            extract_lots(batch).groupBy(*REPORT_KEY, *order_cols).agg(*lot_total_aggs())
        )
        new_summaries = materialize(
            totals.select(
                *REPORT_KEY, *order_cols, "lot_count", "heads", *averages_from_totals()
            )
        )
        return (
            summaries_table.read(new_summaries)
            .unionByName(new_summaries)
            .groupBy(*REPORT_KEY)
            .agg(
                F.max(F.struct(*order_cols, "lot_count", "heads", *METRICS)).alias(
                    "latest"
                )
            )
            .select(*REPORT_KEY, "latest.*")
        )

    return upsert_each_batch(
        deliveries, summaries_table, progress, every, compute_updates
    )


def read_report_summaries(spark: SparkSession, table: str) -> DataFrame:
    """Read the summaries written by ``keep_report_summaries``."""
    return _summary_table(spark, table).read().drop("landed_at")


def _update_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = (
        "user_name string, saleyard string, "
        "reports bigint, latest_date date, last_landed_at timestamp"
    )
    return KeyedTable(spark, root, schema, ["user_name", "saleyard"])


def keep_favourite_updates(
    deliveries: DataFrame,
    favourites: DataFrame,
    table: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a count of landed reports for each user and favourite saleyard.

    State is keyed by saleyard rather than user, and each date set holds at most one entry per
    calendar day. Each batch writes rows only for followers of the affected saleyards.
    """
    followers = materialize(followed_saleyards(favourites))
    by_saleyard = accepted(deliveries).groupBy("saleyard")
    report_stats = by_saleyard.agg(
        F.size(F.collect_set("report_date")).cast("bigint").alias("reports"),
        F.max("report_date").alias("latest_date"),
        F.max("landed_at").alias("last_landed_at"),
    )

    def compute_updates(batch: DataFrame, label: str) -> DataFrame:
        # Materialize the batch first: a join may skip one side when the other is empty, which
        # would leave the streaming state uncommitted.
        return followers.join(materialize(batch), "saleyard")

    updates_table = _update_table(deliveries.sparkSession, table)
    return upsert_each_batch(
        report_stats, updates_table, progress, every, compute_updates
    )


def read_favourite_updates(spark: SparkSession, table: str) -> DataFrame:
    """Read the report counts written by ``keep_favourite_updates``."""
    return _update_table(spark, table).read()
