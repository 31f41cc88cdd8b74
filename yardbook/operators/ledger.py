"""Parse the ledger of downloaded reports and reconcile it with the files and the history."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.dates import STORED_DATE, parse_day_first
from yardbook.functions.evaluation import evaluate_once
from yardbook.functions.text import strip
from yardbook.operators.extract import accepted, report_file_name, triage
from yardbook.operators.ordered import number_rows, with_previous
from yardbook.schema import REPORT_KEY

_LENIENT_FILE_NAME_PATTERN = r"(?s)^(.*)\D(\d\d?-\d\d?-\d{4})(?!\d)"


def parse_entries(entries: DataFrame) -> DataFrame:
    """Strip ``saleyard`` and ``raw_date``, and add ``report_date`` where the date can be parsed.

    The ledger, the publisher's catalog and the fetcher's log all identify reports this way.
    """
    stripped_columns = {name: strip(F.col(name)) for name in ("saleyard", "raw_date")}
    other_columns = [name for name in entries.columns if name not in stripped_columns]
    stripped = entries.select(*other_columns, evaluate_once(**stripped_columns))
    return stripped.select(
        "*", evaluate_once(report_date=parse_day_first(F.col("raw_date")))
    )


def has_report_key() -> Column:
    """Return whether a parsed entry has both a saleyard and a valid date. Never null."""
    return (F.coalesce("saleyard", F.lit("")) != "") & F.col("report_date").isNotNull()


def report_entries(entries: DataFrame) -> DataFrame:
    """Return the parsed entries that have a valid report key."""
    return parse_entries(entries).filter(has_report_key())


def unusable_entries(ledger: DataFrame) -> DataFrame:
    """Return the original, unmodified ledger rows that have no valid report key."""
    parsed = parse_entries(ledger.withColumn("written", F.struct(*ledger.columns)))
    return parsed.filter(~has_report_key()).select("written.*")


def logged_reports(ledger: DataFrame) -> DataFrame:
    """Return one row per logged report, with its first ``seq`` and its number of ``entries``."""
    by_report = report_entries(ledger).groupBy(*REPORT_KEY)
    return by_report.agg(F.min("seq").alias("seq"), F.count("*").alias("entries"))


def typed_ledger(ledger: DataFrame) -> DataFrame:
    """Return the logged reports with a consecutive ``position`` in ``seq`` order."""
    numbered = number_rows(logged_reports(ledger), "position", ["seq"])
    return numbered.select(*REPORT_KEY, "seq", "position", "entries")


def new_entries(ledger: DataFrame, saved: DataFrame, last_seq: int) -> DataFrame:
    """Build ledger rows for unlogged ``saved_reports``, numbered after ``last_seq`` in save order.

    When ``saved`` is small enough to broadcast, Spark pushes the semi join down to the scan, which
    avoids shuffling the whole ledger.
    """
    logged = logged_reports(ledger).join(saved, list(REPORT_KEY), "left_semi")
    unlogged = saved.join(logged, list(REPORT_KEY), "left_anti")
    return number_rows(unlogged, "seq", ["attempt_id", *REPORT_KEY]).select(
        (F.col("seq") + last_seq).alias("seq"),
        "saleyard",
        F.date_format("report_date", STORED_DATE).alias("raw_date"),
    )


def carry_over_suspects(ledger: DataFrame) -> DataFrame:
    """Find ledger rows with the same date as the previous row but a different saleyard.

    This can indicate a stale page that still showed the previous saleyard's report. Two saleyards
    can also sell on the same day, so the rows are flagged for review and never removed.
    """
    entries = parse_entries(ledger).select(
        "seq", *REPORT_KEY, has_report_key().alias("named")
    )
    previous = F.col("previous")
    return (
        with_previous(entries, entries.columns, ["seq"])
        .filter(F.col("named") & previous.named)
        .filter(F.col("report_date") == previous.report_date)
        .filter(F.col("saleyard") != previous.saleyard)
        .select(
            "seq",
            *REPORT_KEY,
            previous.seq.alias("previous_seq"),
            previous.saleyard.alias("previous_saleyard"),
        )
    )


def _underscores_to_spaces(name: Column) -> Column:
    return strip(F.replace(name, F.lit("_"), F.lit(" ")))


def reconcile_ledger(
    ledger: DataFrame, deliveries: DataFrame, lots: DataFrame
) -> DataFrame:
    """Reconcile every report across the ledger, the landed files and the history.

    File names do not distinguish underscores from spaces, so the comparison treats them as equal.
    """
    sources = {
        "in_ledger": report_entries(ledger),
        "in_files": accepted(deliveries),
        "in_history": lots.select(*REPORT_KEY).distinct(),
    }
    tagged_reports = reduce(
        DataFrame.unionByName,
        (
            df.select(*REPORT_KEY, F.lit(source).alias("place"))
            for source, df in sources.items()
        ),
    )
    status = (
        F.when(F.col("in_history") & F.col("in_ledger"), "stored")
        .when(F.col("in_history"), "unlogged")
        .when(F.col("in_files"), "waiting")
        .otherwise("lost")
    )
    return (
        tagged_reports.select(
            evaluate_once(saleyard=_underscores_to_spaces(F.col("saleyard"))),
            "report_date",
            "place",
        )
        .filter(has_report_key())
        .groupBy(*REPORT_KEY)
        .agg(*(F.max(F.col("place") == source).alias(source) for source in sources))
        .withColumn("status", status)
    )


def lost_reports(
    ledger: DataFrame, deliveries: DataFrame, lots: DataFrame
) -> DataFrame:
    """Find logged reports that never yielded lots, with the ``file_name`` to use when refetching.

    Planning skips reports in the ledger, so these would otherwise stay missing permanently.
    ``cause`` is the triage status of the report's latest file, such as ``ignored`` for a workbook
    or an incomplete download and ``bad_date`` for a date without its leading zeros, or else
    ``never_landed``. The saleyard is spelt as in the report's first ledger row.
    """
    # The fetcher names files from the publisher's date label, so the date format can vary.
    stem, date_text = (
        F.regexp_extract("file_name", _LENIENT_FILE_NAME_PATTERN, group)
        for group in (1, 2)
    )
    report_date = parse_day_first(F.translate(date_text, "-", "/"))
    inferred_key = _underscores_to_spaces(stem).alias("saleyard"), report_date.alias(
        "report_date"
    )
    latest_status = F.max_by("status", F.struct("landed_at", "delivery_id")).alias(
        "cause"
    )
    landed = triage(deliveries).groupBy(*inferred_key).agg(latest_status)
    logged_names = (
        report_entries(ledger)
        .groupBy(
            _underscores_to_spaces(F.col("saleyard")).alias("saleyard"), "report_date"
        )
        .agg(F.min_by("saleyard", "seq").alias("logged_as"))
    )
    return (
        reconcile_ledger(ledger, deliveries, lots)
        .filter(F.col("status") == "lost")
        .join(logged_names, list(REPORT_KEY))
        .join(landed, list(REPORT_KEY), "left")
        .select(
            F.col("logged_as").alias("saleyard"),
            "report_date",
            report_file_name(F.col("logged_as"), F.col("report_date")).alias(
                "file_name"
            ),
            F.coalesce("cause", F.lit("never_landed")).alias("cause"),
        )
    )
