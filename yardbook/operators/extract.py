"""Extract the price table from raw report files.

A *delivery* is one landed file. Its name, ``Saleyard_Name_DD-MM-YYYY.csv``, identifies the report.
It contains an optional preamble, a header line starting ``Category,``, price lines up to the first
blank line, and an optional trailer. Every file has its own header, so columns are resolved by name
per file.

Fields are split at every comma, even inside quotes; ``report_checks.irregular_lines`` lists the
affected lines. All operators here run in one pass over the files, with no shuffle or Python UDFs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.dates import FILE_NAME_DATE, parse_file_name_date
from yardbook.functions.evaluation import evaluate_once
from yardbook.functions.text import strip
from yardbook.operators.lots import cast_line_fields
from yardbook.schema import HEADINGS, LINE_COLUMNS, LOT_COLUMNS, REPORT_KEY

# Report files are identified by extension and header; combined copies are excluded by prefix.
REPORT_EXTENSION = ".csv"
COMBINED_PREFIX = "combined"
HEADER_PREFIX = "Category,"

ACCEPTED = "accepted"
IGNORED = "ignored"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_NAME_SUFFIX_LENGTH = len(f"_{FILE_NAME_DATE}{REPORT_EXTENSION}")
_DELIVERY_COLUMNS = ("delivery_id", "file_name", "landed_at", "status", *REPORT_KEY)


def report_file_name(saleyard: Column, report_date: Column) -> Column:
    """The name to save a report under, such as ``Long_Flat_09-04-2025.csv``."""
    date_text = F.date_format(report_date, FILE_NAME_DATE)
    return F.concat(
        F.translate(saleyard, " ", "_"), F.lit("_"), date_text, F.lit(REPORT_EXTENSION)
    )


def field_count(line: Column) -> Column:
    """Count the comma-separated fields in a line."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def _has_enough_fields(line: Column) -> Column:
    return field_count(line) >= F.col("width")


def _parse_file_names(deliveries: DataFrame) -> DataFrame:
    """Parse the report key from each file name, or set ``fault`` if the name is invalid."""
    name = F.col("file_name")
    file_date = parse_file_name_date(
        F.substring(name, 1 - _NAME_SUFFIX_LENGTH, len(FILE_NAME_DATE))
    )
    name_error = (
        F.when(
            ~name.endswith(REPORT_EXTENSION) | name.startswith(COMBINED_PREFIX), IGNORED
        )
        .when(F.length(name) <= _NAME_SUFFIX_LENGTH, "short_name")
        .when(F.col("day").isNull(), "bad_date")
    )
    stem = F.translate(F.left(name, F.length(name) - _NAME_SUFFIX_LENGTH), "_", " ")
    is_valid = F.col("fault").isNull()
    return (
        deliveries.withColumns({"day": file_date, "stem": stem})
        .withColumn("fault", name_error)
        .withColumn("saleyard", F.when(is_valid, strip(F.col("stem"))))
        .withColumn("report_date", F.when(is_valid, F.col("day")))
    )


def _stripped_lines(content: Column) -> Column:
    """Split into stripped lines, normalising line endings to avoid a much slower regex split."""
    text = F.substr(
        content, F.when(content.startswith(_BYTE_ORDER_MARK), 2).otherwise(1)
    )
    normalised = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return F.transform(
        F.split(F.when(content.contains("\r"), normalised).otherwise(text), "\n"), strip
    )


def locate_tables(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery with its ``status``, report key and price table location.

    ``header`` is the stripped header line, ``header_no`` its line number and ``width`` its number
    of fields. ``body`` holds all the stripped lines after it, and ``table`` those before the first
    blank one.
    """
    lines = F.col("lines")
    body = F.col("body")
    header_no = F.col("header_no")
    is_header = F.transform(lines, lambda line: line.startswith(HEADER_PREFIX))
    first_blank = F.array_position(F.array_append(body, ""), "").cast("int")
    status = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("header").isNull(), "no_header")
        .when(F.exists("table", _has_enough_fields), ACCEPTED)
        .otherwise("no_rows")
    )
    located = (
        _parse_file_names(deliveries)
        .withColumn(
            "lines", F.when(F.col("fault").isNull(), _stripped_lines(F.col("content")))
        )
        .withColumn("header_no", F.array_position(is_header, True).cast("int"))
        .withColumn("header", F.get(lines, header_no - 1))
        .withColumn("width", field_count(F.col("header")))
        .withColumn(
            "body", F.when(header_no > 0, F.slice(lines, header_no + 1, F.size(lines)))
        )
        .withColumn("table", F.slice(body, 1, first_blank - 1))
    )
    output_columns = (*REPORT_KEY, "header", "header_no", "width", "body", "table")
    results = evaluate_once(
        status=status, **{name: F.col(name) for name in output_columns}
    )
    return located.select("delivery_id", "file_name", "landed_at", results)


def triage(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's report key, validation status and row count.

    ``status`` is the first that applies of ``ignored`` (not a report file), the rejections
    ``short_name``, ``bad_date``, ``no_header`` and ``no_rows``, and ``accepted``.
    """
    row_count = F.coalesce(
        F.array_size(F.filter("table", _has_enough_fields)), F.lit(0)
    )
    return locate_tables(deliveries).select(
        *_DELIVERY_COLUMNS, row_count.cast("bigint").alias("row_count")
    )


def accepted(deliveries: DataFrame) -> DataFrame:
    """Return the ``triage`` rows for deliveries that yield lots."""
    return triage(deliveries).filter(F.col("status") == ACCEPTED)


def rejected_deliveries(triaged: DataFrame) -> DataFrame:
    """Return the rejected report files with their rejection ``reason``."""
    rejected = triaged.filter(~F.col("status").isin(ACCEPTED, IGNORED))
    return rejected.select(
        "delivery_id", "file_name", "landed_at", F.col("status").alias("reason")
    )


def extract_table_fields(
    deliveries: DataFrame, explode: Callable[[Column], Column] = F.posexplode
) -> DataFrame:
    """Return one row per lot with its twelve fields as raw strings; missing columns are null.

    Lines with fewer fields than the header are dropped, and extra fields are ignored.
    """
    expected_headings = F.lit([HEADINGS[name] for name in LINE_COLUMNS])
    indices = F.transform(
        expected_headings,
        lambda name: F.array_position("headings", name).cast("int") - 1,
    )
    table = F.when(F.col("status") == ACCEPTED, F.col("table"))
    fields = F.col("fields")
    indices_col = F.col("places")
    named_fields = (
        F.get(fields, indices_col[i]).alias(name) for i, name in enumerate(LINE_COLUMNS)
    )
    return (
        locate_tables(deliveries)
        .select("*", evaluate_once(headings=F.split("header", ",")))
        .withColumn("places", indices)
        .select(
            *_DELIVERY_COLUMNS,
            "header_no",
            "width",
            indices_col,
            explode(table).alias("offset", "line"),
        )
        .select("*", evaluate_once(fields=F.split("line", ",")))
        .filter(fields.isNull() | (F.size(fields) >= F.col("width")))
        .select(
            *_DELIVERY_COLUMNS,
            (F.col("header_no") + F.col("offset") + 1).alias("line_no"),
            *named_fields,
        )
    )


def extract_lots(deliveries: DataFrame) -> DataFrame:
    """Extract typed lots with their source delivery and line number. Labels are not cleaned."""
    lots = cast_line_fields(extract_table_fields(deliveries))
    return lots.select("delivery_id", "landed_at", "line_no", *LOT_COLUMNS)


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse lots and statuses in one pass: a row per lot, an empty row per unaccepted delivery."""
    return cast_line_fields(extract_table_fields(deliveries, F.posexplode_outer))
