"""Parse the lines of a CSV copy of the history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.dates import parse_day_first
from yardbook.functions.evaluation import evaluate_once
from yardbook.functions.text import empty_as_null, strip
from yardbook.operators.joins import join_on
from yardbook.operators.lots import cast_line_fields
from yardbook.schema import HEADINGS, LOT_COLUMNS

# Embedded quotes are escaped by doubling, and whitespace in fields is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_HEADER_PREFIX = f"{HEADINGS['saleyard']},{HEADINGS['report_date']},"
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
# Matches a fully quoted or quote-free field, followed by a comma.
_REGULAR_FIELD_PATTERN = rf'\G({_QUOTED_PATTERN}|[^,"\r\n]*+),'
# Matches any number of complete fields, followed by one with an unclosed quote.
_OPEN_FIELD_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PATTERN}|(?!"))[^,]*+,)*+(?!{_QUOTED_PATTERN})"'
)


def cast_lot_columns(df: DataFrame) -> DataFrame:
    """Cast the 14 lot columns from strings. Unparseable values become null; no rows are dropped."""
    key_columns = {
        "saleyard": empty_as_null(F.col("saleyard")),
        "report_date": parse_day_first(strip(F.col("report_date"))),
    }
    return cast_line_fields(df.withColumns(key_columns))


def parse_history_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines, skipping empty lines and header lines wherever they occur.

    A line without exactly 14 fields keeps its text in ``malformed``, which is otherwise null.
    """
    text = F.col("line_text")
    schema = ", ".join(f"{name} string" for name in (*LOT_COLUMNS, "malformed"))
    record = F.from_csv(
        text, schema, CSV_DIALECT | {"columnNameOfCorruptRecord": "malformed"}
    )
    data_lines = lines.filter((text != "") & ~text.startswith(_HEADER_PREFIX))
    return cast_lot_columns(
        data_lines.select("line_no", evaluate_once(record=record)).select(
            "line_no", "record.*"
        )
    )


def _remove_quoted_text(line: Column) -> Column:
    """Remove quoted field text from a line, so that every remaining comma is a delimiter."""
    without_quoted = F.regexp_replace(line, rf"(?<![^,]){_QUOTED_PATTERN}", "")
    return F.when(line.contains('"'), without_quoted).otherwise(line)


def _field_count(line: Column) -> Column:
    return F.size(F.split(_remove_quoted_text(line), ","))


def leaves_quote_open(line: Column) -> Column:
    """Return whether a line ends inside a quoted field."""
    return line.contains('"') & line.rlike(_OPEN_FIELD_PATTERN)


def can_close_quote(line: Column) -> Column:
    """Return whether a line has an unescaped quote, which would close a field opened earlier."""
    return F.replace(line, F.lit('""')).contains('"')


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _with_fields(df: DataFrame, line: Column, max_width: int) -> DataFrame:
    """Add a line's ``field_count`` and a ``fields`` array with at least its first ``max_width``.

    Spark's CSV parser is slow on single lines, so it only handles stray or unclosed quotes.
    """
    has_quote = line.contains('"')
    tokens = F.col("cut")
    field_count = F.col("field_count")
    matches = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_REGULAR_FIELD_PATTERN), 1
    )
    names = [f"field_{i}" for i in range(max_width)]
    # Pad short records: Spark handles missing fields by throwing an exception, which is slow.
    padded = F.concat(line, F.repeat(F.lit(","), max_width - field_count))
    record = F.from_csv(
        padded, ", ".join(f"{name} string" for name in names), CSV_DIALECT
    )
    parsed = F.transform(
        F.array(record), lambda row: F.array(*(row[name] for name in names))
    )[0]
    is_regular = F.col("regular")
    unquoted = F.array(*(_unquote_field(F.get(tokens, i)) for i in range(max_width)))
    fields = F.when(~has_quote, tokens).when(is_regular, unquoted).otherwise(parsed)
    return (
        df.select(
            "*",
            evaluate_once(cut=F.when(has_quote, matches).otherwise(F.split(line, ","))),
        )
        .withColumn("regular", ~has_quote | (F.concat_ws(",", tokens) == line))
        .withColumn(
            "field_count",
            F.when(is_regular, F.size(tokens)).otherwise(_field_count(line)),
        )
        .select(*df.columns, field_count, fields.alias("fields"))
    )


def parse_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each ``line_text`` into the 14 typed lot columns, using its ``file``'s ``header``.

    Each column takes the first field whose heading matches exactly, or null. ``is_record`` is false
    for empty lines and repeated headers. A record keeps its text in ``malformed`` if its field
    count differs from the header's, or if the header has no known heading.
    """
    text, header = F.col("line_text"), F.col("header")
    max_width = headers.agg(F.max(_field_count(header))).first()[0] or 1
    expected_headings = F.lit(list(HEADINGS.values()))
    indices = F.transform(
        expected_headings, lambda name: F.array_position("fields", name).cast("int") - 1
    )
    layouts = _with_fields(headers, header, max_width).select(
        "file", header, indices.alias("places"), F.col("field_count").alias("width")
    )
    is_record = (text != "") & (text != header)
    matches_layout = (F.col("field_count") == F.col("width")) & (
        F.array_max("places") >= 0
    )
    raw_columns = {
        name: F.get("fields", F.col("places")[i]) for i, name in enumerate(LOT_COLUMNS)
    }
    # Extracting and casting in one step would generate a method too long for the JVM to compile.
    raw_records = _with_fields(
        join_on(lines, layouts, ["file"]), text, max_width
    ).select(
        *(name for name in lines.columns if name != "line_text"),
        is_record.alias("is_record"),
        F.when(is_record & ~matches_layout, text).alias("malformed"),
        evaluate_once(**raw_columns),
    )
    return cast_lot_columns(raw_records)


def history_lots(records: DataFrame) -> DataFrame:
    """Return the well-formed lots from ``parse_history_lines`` output, with their line numbers."""
    return records.filter(F.col("malformed").isNull()).select("line_no", *LOT_COLUMNS)


def malformed_lines(records: DataFrame) -> DataFrame:
    """Return the malformed lines from ``parse_history_lines`` output."""
    malformed = records.filter(F.col("malformed").isNotNull())
    return malformed.select("line_no", F.col("malformed").alias("line_text"))
