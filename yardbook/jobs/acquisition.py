"""Jobs that plan report downloads and record the results. Downloading is handled elsewhere."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.operators.attempts import plan_outcomes, saved_reports
from yardbook.operators.catalog import CUTOFF, pending_reports
from yardbook.operators.ledger import typed_ledger, unusable_entries
from yardbook.schema import ATTEMPTS, CATALOG, REPORT_KEY
from yardbook.session import run_concurrently
from yardbook.sources.editions import publish
from yardbook.sources.ledger import Ledger, read_ledger


def start_ledger(spark: SparkSession, source: str, ledger: str) -> None:
    """Initialise the ledger table from an existing CSV or Parquet download log."""
    Ledger(spark, ledger).start_from(read_ledger(spark, source))


def import_ledger(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Deduplicate a download log by report, publish it as ``typed_ledger`` and return it.

    Rows that do not identify a report are published separately as ``unusable_entries``.
    """
    log_df = read_ledger(spark, source)
    typed_df, _ = run_concurrently(
        spark,
        lambda: publish(typed_ledger(log_df), f"{out}/typed_ledger"),
        lambda: publish(unusable_entries(log_df), f"{out}/unusable_entries"),
    )
    return typed_df


def plan_downloads(
    spark: SparkSession, catalog: str, ledger: str, out: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Publish and return the ``work_list`` of catalog reports that are not in the ledger."""
    catalog_df = spark.read.schema(CATALOG).parquet(catalog)
    return publish(
        pending_reports(catalog_df, read_ledger(spark, ledger), cutoff),
        f"{out}/work_list",
    )


def record_downloads(spark: SparkSession, attempts: str, ledger: str) -> DataFrame:
    """Record saved reports idempotently and return the ledger with new rows flagged ``is_new``."""
    ledger_table = Ledger(spark, ledger)
    existing_df = ledger_table.read().withColumn("is_new", F.lit(False))
    inserted_df = ledger_table.record(
        saved_reports(spark.read.schema(ATTEMPTS).parquet(attempts))
    )
    return existing_df.unionByName(inserted_df.withColumn("is_new", F.lit(True)))


def run_acquisition(
    spark: SparkSession,
    catalog: str,
    ledger: str,
    attempts: str,
    out: str,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Plan the downloads, record the planned reports that were saved, and return each outcome.

    Publishes ``work_list``, ``outcomes`` and ``still_pending`` under ``out``. Download attempts
    for reports outside the plan are ignored. Restarting does not create duplicate ledger entries.
    """
    plan_df = plan_downloads(spark, catalog, ledger, out, cutoff)
    attempts_df = spark.read.schema(ATTEMPTS).parquet(attempts)
    outcomes_df = publish(plan_outcomes(plan_df, attempts_df), f"{out}/outcomes")
    saved_df = saved_reports(attempts_df).join(plan_df, list(REPORT_KEY), "left_semi")
    pending_df = outcomes_df.filter(F.col("status") != "saved").select(plan_df.columns)
    run_concurrently(
        spark,
        lambda: Ledger(spark, ledger).record(saved_df),
        lambda: publish(pending_df, f"{out}/still_pending"),
    )
    return outcomes_df.drop("pos")
