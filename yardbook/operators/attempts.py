"""Transform the fetcher's log, which has one row per download attempt and may contain duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.dates import MICROS_PER_SECOND, time_bucket
from yardbook.functions.text import strip
from yardbook.operators.joins import join_on
from yardbook.operators.ledger import report_entries
from yardbook.schema import REPORT_KEY

# Maximum delay before a saved file lands, and the inactivity gap that ends a saleyard session.
LANDING_TIMEOUT_SECONDS = 30
SESSION_GAP_SECONDS = 600


def is_saved() -> Column:
    """Return whether an attempt succeeded."""
    return F.col("outcome") == "saved"


def saved_reports(attempts: DataFrame) -> DataFrame:
    """Return one row per saved report, with its first successful ``attempt_id``."""
    saved = report_entries(attempts.filter(is_saved()))
    return saved.groupBy(*REPORT_KEY).agg(F.min("attempt_id").alias("attempt_id"))


def plan_outcomes(plan: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add the ``attempts`` count and status (saved, failed or untried) to each planned report."""
    attempt_stats = (
        report_entries(attempts)
        .groupBy(*REPORT_KEY)
        .agg(
            F.count_distinct("attempt_id").alias("attempts"),
            F.min(F.when(is_saved(), F.col("attempted_at"))).alias("saved_at"),
        )
    )
    status = (
        F.when(F.col("saved_at").isNotNull(), "saved")
        .when(F.col("attempts").isNotNull(), "failed")
        .otherwise("untried")
    )
    return plan.join(attempt_stats, list(REPORT_KEY), "left").select(
        *plan.columns,
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        status.alias("status"),
        "saved_at",
    )


def download_reliability(attempts: DataFrame) -> DataFrame:
    """Count attempts by outcome, retried reports and never-saved reports per saleyard."""
    outcomes = {"saved": "saved", "timeouts": "timeout", "errors": "error"}
    return (
        report_entries(attempts)
        .select("attempt_id", *REPORT_KEY, "attempt_no", "outcome")
        .distinct()
        .groupBy(*REPORT_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max("attempt_no").alias("last_try"),
            *(
                F.count_if(F.col("outcome") == value).alias(name)
                for name, value in outcomes.items()
            ),
        )
        .groupBy("saleyard")
        .agg(
            *(F.sum(name).alias(name) for name in ("attempts", *outcomes)),
            F.count("*").alias("reports"),
            F.count_if(F.col("last_try") > 1).alias("reports_retried"),
            F.count_if(F.col("saved") == 0).alias("reports_unsaved"),
        )
    )


def confirm_downloads(
    saves: DataFrame,
    landings: DataFrame,
    timeout_seconds: int = LANDING_TIMEOUT_SECONDS,
) -> DataFrame:
    """Match each save to its file's first delivery within ``timeout_seconds``, or nulls if none.

    This as-of join avoids generating all save/delivery pairs. Timestamps are bucketed by
    ``timeout_seconds``, so a match can only be in the save's own bucket or the next. Each window
    partition therefore holds one file name's distinct timestamps from two buckets, even for
    frequent file names.
    """
    event_keys = ["file_name", "slot", "at"]
    save_events = saves.select(
        "file_name",
        time_bucket("attempted_at", timeout_seconds).alias("slot"),
        F.unix_micros("attempted_at").alias("at"),
        F.lit(True).alias("asked"),
    )
    bucket = time_bucket("landed_at", timeout_seconds)
    landing_events = landings.select(
        "file_name",
        F.explode(F.array(bucket - 1, bucket)).alias("slot"),
        F.unix_micros("landed_at").alias("at"),
        "delivery_id",
    )
    lookahead_window = (
        Window.partitionBy("file_name", "slot")
        .orderBy(F.desc("at"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    landing = F.when(F.col("delivery_id").isNotNull(), F.struct("at", "delivery_id"))
    confirmed = (
        save_events.unionByName(landing_events, allowMissingColumns=True)
        .filter(F.col("file_name").isNotNull())
        .groupBy(event_keys)
        .agg(F.max("asked").alias("asked"), F.min("delivery_id").alias("delivery_id"))
        .withColumn("next", F.last(landing, ignorenulls=True).over(lookahead_window))
        .filter(
            F.col("asked")
            & (F.col("next.at") - F.col("at") <= timeout_seconds * MICROS_PER_SECOND)
        )
        .select(
            "file_name",
            F.timestamp_micros("at").alias("attempted_at"),
            "next.delivery_id",
            F.timestamp_micros("next.at").alias("landed_at"),
        )
    )
    save_attempts = saves.select("attempt_id", "file_name", "attempted_at")
    return join_on(save_attempts, confirmed, ["file_name", "attempted_at"], "left")


def activity_spans(
    attempts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate distinct attempts into a span per saleyard and time bucket for ``merge_sessions``.

    The bucket width equals the session gap, so a bucket's attempts always belong to one session.
    """
    return (
        attempts.withColumn("saleyard", strip(F.col("saleyard")))
        .filter(F.col("saleyard") != "")
        .groupBy("saleyard", time_bucket("attempted_at", gap_seconds).alias("slot"))
        .agg(
            F.min("attempted_at").alias("first_at"),
            F.max("attempted_at").alias("last_at"),
            F.count("*").alias("attempts"),
            F.count_if(is_saved()).alias("saved"),
        )
        .drop("slot")
    )


def merge_sessions(
    spans: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    within: Sequence[str] = ("saleyard",),
) -> DataFrame:
    """Merge a saleyard's spans or existing sessions that are at most ``gap_seconds`` apart.

    Each window partition grows with the saleyard's active time, not with its number of attempts.
    """
    window = Window.partitionBy(*within).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_at") - F.unix_micros(previous_end)
    return (
        spans.withColumn("restarts", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("session", F.count_if("restarts").over(window))
        .groupBy(*within, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("saved").alias("saved"),
        )
        .drop("session")
    )
