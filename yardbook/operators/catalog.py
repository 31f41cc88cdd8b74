"""Identify reports in the publisher's catalog that have not been fetched yet.

The catalog lists each saleyard's report dates in source order (``pos``), usually newest first. A
list that starts with ``(Blank)`` is treated as empty, and a list ends at its first date on or
before the cutoff, even if newer dates follow.

Both rules reduce to two aggregates per saleyard, so no list has to be sorted or held in a single
task.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.operators.extract import report_file_name
from yardbook.operators.joins import join_on
from yardbook.operators.ledger import logged_reports, parse_entries
from yardbook.schema import REPORT_KEY

# Reports dated on or before CUTOFF are excluded. BLANK_LABEL marks a list with no reports.
CUTOFF = date(2024, 1, 1)
BLANK_LABEL = "(Blank)"

_NON_EMPTY_FILTER = "saleyard != '' AND raw_date != ''"


def _distinct_labels(catalog: DataFrame) -> DataFrame:
    """Deduplicate each saleyard's date labels, keeping the first ``pos`` of each."""
    non_empty = parse_entries(catalog).filter(_NON_EMPTY_FILTER)
    return non_empty.groupBy("saleyard", "raw_date", "report_date").agg(
        F.min("pos").alias("pos")
    )


def _list_limits(labels: DataFrame, cutoff: date) -> DataFrame:
    """Compute each saleyard's ``is_blank`` flag and cutoff position (``stop_pos``), if any."""
    blank_pos = F.min(F.when(F.col("raw_date") == BLANK_LABEL, F.col("pos")))
    return labels.groupBy("saleyard").agg(
        blank_pos.eqNullSafe(F.min("pos")).alias("is_blank"),
        F.min(F.when(F.col("report_date") <= cutoff, F.col("pos"))).alias("stop_pos"),
    )


def _classify_labels(catalog: DataFrame, cutoff: date) -> DataFrame:
    labels = _distinct_labels(catalog)
    status = (
        F.when(F.col("is_blank"), "blank_saleyard")
        .when(F.col("pos") >= F.col("stop_pos"), "cutoff")
        .when(F.col("report_date").isNull(), "unreadable")
        .otherwise("listed")
    )
    with_limits = join_on(labels, _list_limits(labels, cutoff), ["saleyard"])
    return with_limits.select("pos", *REPORT_KEY, status.alias("verdict"))


def screen_catalog(catalog: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Classify each catalog row with the first matching ``verdict``.

    In order of precedence, the values are ``empty``, ``repeat``, ``blank_saleyard``, ``cutoff``,
    ``unreadable`` and ``listed``.
    """
    first_occurrences = _classify_labels(catalog, cutoff).select("pos", "verdict")
    status = F.coalesce(
        "verdict", F.when(F.expr(_NON_EMPTY_FILTER), "repeat").otherwise("empty")
    )
    classified = parse_entries(catalog).join(first_occurrences, "pos", "left")
    return classified.select(
        "pos", "saleyard", "raw_date", "report_date", status.alias("verdict")
    )


def pending_reports(
    catalog: DataFrame, ledger: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Return listed reports missing from the ledger, each with its target ``file_name``."""
    return (
        _classify_labels(catalog, cutoff)
        .filter(F.col("verdict") == "listed")
        .groupBy(*REPORT_KEY)
        .agg(F.min("pos").alias("pos"))
        .join(logged_reports(ledger), list(REPORT_KEY), "left_anti")
        .withColumn(
            "file_name", report_file_name(F.col("saleyard"), F.col("report_date"))
        )
    )


def catalog_coverage(
    catalog: DataFrame, ledger: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Return listed, downloaded and pending report counts and freshness dates per saleyard."""
    report_date = F.col("report_date")
    # Keep unlisted labels with a null date so that their saleyard still appears in the output.
    offered = _classify_labels(catalog, cutoff).select(
        "saleyard",
        F.when(F.col("verdict") == "listed", report_date).alias("report_date"),
    )
    downloaded_date = F.when(F.col("seq").isNotNull(), report_date)
    pending_date = F.when(F.col("seq").isNull(), report_date)
    return (
        offered.distinct()
        .join(logged_reports(ledger), list(REPORT_KEY), "left")
        .groupBy("saleyard")
        .agg(
            F.count(report_date).alias("offered"),
            F.count(downloaded_date).alias("downloaded"),
            F.count(pending_date).alias("pending"),
            F.max(report_date).alias("latest_offered"),
            F.max(downloaded_date).alias("latest_downloaded"),
            F.min(pending_date).alias("oldest_pending"),
        )
    )
