"""Data quality checks for dropped, misparsed or changed content in landed files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.functions.dates import utc_day, week_start
from yardbook.functions.numbers import finite, parse_number
from yardbook.operators.extract import (
    accepted,
    field_count,
    locate_tables,
    extract_table_fields,
)
from yardbook.operators.ordered import with_previous
from yardbook.operators.selection import WINDOWS
from yardbook.schema import HEADINGS, LINE_COLUMNS, MEASURES, REPORT_KEY
from yardbook.storage import materialize


def irregular_lines(deliveries: DataFrame) -> DataFrame:
    """Return dropped, truncated or likely misparsed body lines, with the first matching reason."""
    line = F.col("line_text")
    num_fields = field_count(F.col("line_text"))
    width = F.col("width")
    reason = (
        F.when(
            F.col("offset") >= F.col("table_size"),
            F.when(num_fields >= width, "after_table"),
        )
        .when(num_fields < width, "short")
        .when(line == F.col("header"), "repeated_header")
        .when(line.contains('"'), "quoted")
        .when(num_fields > width, "surplus_fields")
        .when(F.octet_length(line) == num_fields - 1, "only_commas")
    )
    line_no = F.col("header_no") + F.col("offset") + 1
    return (
        locate_tables(deliveries)
        .withColumn("table_size", F.size("table"))
        .select("*", F.posexplode("body").alias("offset", "line_text"))
        .select("delivery_id", line_no.alias("line_no"), reason.alias("reason"), line)
        .filter(F.col("reason").isNotNull())
    )


def unreadable_measures(deliveries: DataFrame) -> DataFrame:
    """Return each non-empty measure value that parses to null, with field and delivery counts."""
    raw_text = F.col("raw_text")
    return (
        extract_table_fields(deliveries)
        .unpivot("delivery_id", list(MEASURES), "measure", "raw_text")
        .filter((raw_text != "") & finite(parse_number(raw_text)).isNull())
        .groupBy("measure", "raw_text")
        .agg(
            F.count("*").alias("fields"),
            F.count_distinct("delivery_id").alias("deliveries"),
        )
    )


def header_layouts(deliveries: DataFrame) -> DataFrame:
    """Return each distinct header's usage, date range, missing columns and unknown field count."""
    headings = F.split("header", ",")
    expected = [HEADINGS[name] for name in LINE_COLUMNS]
    missing = (
        F.when(~F.array_contains(headings, HEADINGS[name]), name)
        for name in LINE_COLUMNS
    )
    return (
        locate_tables(deliveries)
        .filter(F.col("header").isNotNull())
        .groupBy("header")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("saleyard").alias("saleyards"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
        .withColumn("missing_columns", F.concat_ws(",", *missing))
        .withColumn(
            "unknown_fields",
            F.size(F.filter(headings, lambda name: ~name.isin(expected))),
        )
    )


def latest_versions(lots: DataFrame) -> DataFrame:
    """Return the extracted lots from the latest delivery of each report."""
    arrival_order = F.struct("landed_at", "delivery_id")
    latest = lots.groupBy(*REPORT_KEY).agg(
        F.max(arrival_order)["delivery_id"].alias("delivery_id")
    )
    return lots.join(latest.select("delivery_id"), "delivery_id", "left_semi")


def redelivery_changes(lots: DataFrame) -> DataFrame:
    """Compare the distinct extracted lots of each delivery with the report's previous delivery.

    ``lots`` is read twice. Each lot is in at most two comparisons, regardless of how many times its
    report was delivered.
    """
    versions = lots.select("delivery_id", "landed_at", *REPORT_KEY).distinct()
    pair_key = ["delivery_id", "previous_delivery_id", *REPORT_KEY]
    pair_sources = (
        with_previous(
            versions, ["delivery_id"], ["landed_at", "delivery_id"], within=REPORT_KEY
        )
        .withColumn("previous_delivery_id", F.col("previous.delivery_id"))
        .filter(F.col("previous_delivery_id").isNotNull())
        .select(
            *pair_key,
            F.explode(F.array("delivery_id", "previous_delivery_id")).alias("source")
        )
    )
    lines = lots.select(F.col("delivery_id").alias("source"), *LINE_COLUMNS)
    is_current = F.col("source") == F.col("delivery_id")
    in_current = F.col("now")
    in_previous = F.col("before")
    return (
        lines.join(materialize(pair_sources), "source")
        .groupBy(*pair_key, *LINE_COLUMNS)
        .agg(F.max(is_current).alias("now"), F.max(~is_current).alias("before"))
        .groupBy(*pair_key)
        .agg(
            F.count_if(~in_previous).alias("rows_added"),
            F.count_if(~in_current).alias("rows_removed"),
            F.count_if(in_current & in_previous).alias("rows_kept"),
        )
    )


def arrival_lateness(deliveries: DataFrame, fresh_days: int = WINDOWS[0]) -> DataFrame:
    """Count reports per week by first arrival: before the sale, within ``fresh_days``, or later."""
    delay = F.datediff("arrived", "report_date")
    return (
        accepted(deliveries)
        .groupBy(*REPORT_KEY)
        .agg(F.min(utc_day("landed_at")).alias("arrived"))
        .groupBy(week_start("arrived").alias("week"))
        .agg(
            F.count("*").alias("reports"),
            F.count_if(delay < 0).alias("early"),
            F.count_if(delay.between(0, fresh_days - 1)).alias("fresh"),
            F.count_if(delay >= fresh_days).alias("backfill"),
            F.max(delay).alias("max_delay_days"),
        )
    )
