"""Readers and writers for shared CSV files: the combined history, download log and favourites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from yardbook.functions.dates import STORED_DATE
from yardbook.operators.history_lines import (
    CSV_DIALECT,
    parse_by_header,
    can_close_quote,
    leaves_quote_open,
    cast_lot_columns,
)
from yardbook.operators.joins import join_on
from yardbook.operators.lots import nullify_non_finite
from yardbook.operators.ordered import number_rows, running_total
from yardbook.schema import HEADINGS, LOT_COLUMNS, REPORT_KEY
from yardbook.sources.editions import live_folders, uses_editions, write_edition
from yardbook.storage import materialize

# Sort keys that restore the original row order, even when a file is read by multiple tasks.
FILE_ORDER = ("file", "split", "row")

# Fields may contain line breaks, so exported files are not splittable: one task reads each.
LOTS_PER_FILE = 250_000

_LINE_PATTERN = r"[^\r\n]*+(?:\r\n?|\n)"


def _string_schema(headings: Sequence[str]) -> StructType:
    return StructType([StructField(heading, StringType()) for heading in headings])


def write_display_csv(df: DataFrame, root: str) -> None:
    """Publish a sorted table with one row per band or week as a single human-readable CSV file."""
    writer = (
        df.coalesce(1)
        .write.format("csv")
        .options(**CSV_DIALECT, header=True, lineSep="\n")
    )
    write_edition(df.sparkSession, writer, root, "replace")


def write_history_csv(
    lots: DataFrame, root: str, overwrite: bool = True, label: str | None = None
) -> None:
    """Publish lots as CSV files with headers, writing nulls as empty fields.

    Replaces the previous export, or appends to it if ``overwrite`` is False. Each task writes its
    own files of at most ``LOTS_PER_FILE`` lots, which avoids a shuffle.
    """
    df = nullify_non_finite(lots).select(*LOT_COLUMNS).withColumnsRenamed(HEADINGS)
    writer = df.write.format("csv").options(
        **CSV_DIALECT, header=True, dateFormat=STORED_DATE, emptyValue="", lineSep="\n"
    )
    writer = writer.option("maxRecordsPerFile", LOTS_PER_FILE)
    write_edition(
        lots.sparkSession, writer, root, "replace" if overwrite else "add", label
    )


def _with_file_position(df: DataFrame) -> DataFrame:
    metadata = F.col("_metadata")
    position = (
        metadata["file_path"],
        metadata["file_block_start"],
        F.monotonically_increasing_id(),
    )
    return df.withColumns(dict(zip(FILE_ORDER, position)))


def _number_in_file_order(df: DataFrame, name: str) -> DataFrame:
    return number_rows(_with_file_position(df), name, FILE_ORDER).select(
        name, *df.columns
    )


def _accumulate_quote_state(transitions: DataFrame, order: WindowSpec) -> DataFrame:
    """Compose quote-state transitions cumulatively over the ``order`` window.

    ``if_closed`` and ``if_open`` say whether a quote is open after a row, for each starting state.
    Counting quotes is not enough: one in the middle of a field, as in ``5" pipe``, is a literal.
    Each transition preserves, toggles or resets the state, so the result depends on the last reset
    and the number of toggles since.
    """
    if_closed = F.col("if_closed")
    if_open = F.col("if_open")
    is_toggled = F.col("flipped")
    last_reset = F.col("setting")
    reset_state = F.when(if_closed == if_open, if_closed != is_toggled)
    cumulative_states = {
        "if_closed": F.coalesce(last_reset, F.lit(False)) != is_toggled,
        "if_open": F.coalesce(last_reset, F.lit(True)) != is_toggled,
    }
    return (
        transitions.withColumn(
            "flipped", F.count(F.when(if_closed & ~if_open, 1)).over(order) % 2 == 1
        )
        .withColumn("setting", F.last(reset_state, ignorenulls=True).over(order))
        .withColumns(cumulative_states)
        .select(transitions.columns)
    )


def _mark_open_quotes(lines: DataFrame) -> DataFrame:
    """Add ``starts_open`` and ``ends_open``: whether each line starts or ends inside quotes.

    Quote state is propagated across file splits using one summary row per split.
    """
    text = F.col("line_text")
    split_window = Window.partitionBy("file", "split").orderBy("row")
    file_window = Window.partitionBy("file").orderBy("split")
    transitions = {
        "if_closed": leaves_quote_open(text),
        "if_open": leaves_quote_open(F.concat(F.lit('"'), text)),
    }
    previous_states = {
        "was_if_closed": F.lag("if_closed", default=False).over(split_window),
        "was_if_open": F.lag("if_open", default=True).over(split_window),
    }
    line_states = materialize(
        _accumulate_quote_state(
            lines.withColumns(transitions), split_window
        ).withColumns(previous_states)
    )
    end_states = (F.max_by(name, "row").alias(name) for name in transitions)
    split_states = _accumulate_quote_state(
        line_states.groupBy("file", "split").agg(*end_states), file_window
    ).select(
        "file",
        "split",
        F.lag("if_closed", default=False).over(file_window).alias("entered_open"),
    )
    return join_on(line_states, split_states, ["file", "split"]).select(
        *lines.columns,
        F.expr("IF(entered_open, was_if_open, was_if_closed)").alias("starts_open"),
        F.expr("IF(entered_open, if_open, if_closed)").alias("ends_open"),
    )


def _rejoin_records(lines: DataFrame) -> DataFrame:
    """Reassemble CSV records from lines that still include their line terminators.

    Each record keeps the position of its first line. An unterminated quote does not merge lines,
    so the records after it stay separate.
    """
    text = F.col("line_text")
    position = F.struct("split", "row")
    flagged = _mark_open_quotes(lines)
    last_closing_quotes = (
        flagged.filter(can_close_quote(text))
        .groupBy("file")
        .agg(F.max(position).alias("last"))
    )
    flagged = join_on(flagged, last_closing_quotes, ["file"], "left")
    is_continuation = F.col("starts_open") & (position <= F.col("last"))
    is_multiline = is_continuation | (F.col("ends_open") & (position < F.col("last")))
    start_flag = (~is_continuation).cast("int").alias("begins")
    fragments = flagged.filter(is_multiline).select(*lines.columns, start_flag)
    full_record = F.col("parts")[0].withField(
        "line_text", F.array_join("parts.line_text", "")
    )
    multiline_records = (
        running_total(fragments, "record", "begins", ["split", "row"], within=["file"])
        .groupBy("file", "record")
        .agg(
            F.sort_array(F.collect_list(F.struct("split", "row", text))).alias("parts")
        )
        .select("file", F.inline(F.array(full_record)))
    )
    records = (
        flagged.filter(~is_multiline)
        .select(lines.columns)
        .unionByName(multiline_records)
    )
    return records.withColumn(
        "line_text", F.regexp_replace(text, r"(?:\r\n?|\n)\z", "")
    )


def _read_lines_with_breaks(
    spark: SparkSession, path: str, files: list[str]
) -> DataFrame:
    """Read the lines of ``files``, keeping line terminators since quoted fields may contain them."""
    df = spark.read.schema("line_text string").text(path, lineSep="\n")
    lines = F.regexp_extract_all(
        F.concat("line_text", F.lit("\n")), F.lit(_LINE_PATTERN), 0
    )
    return (
        _with_file_position(df.filter(F.col("_metadata.file_path").isin(files)))
        .select("file", "split", F.explode(lines).alias("line_text"))
        .withColumn("row", F.monotonically_increasing_id())
    )


def read_history_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse every line of a CSV file or folder with ``parse_by_header``, adding ``FILE_ORDER``.

    A first scan finds each file's header and detects multiline quoted fields. Files that have them
    are split across tasks at line feeds, and their multiline records are reassembled. Other files
    are split at any line break.
    """
    reader = spark.read.schema("line_text string")
    text = F.col("line_text")
    lines = _with_file_position(reader.text(path))
    # Using collect_set makes Spark choose hash aggregation over sort-based aggregation.
    has_multiline_field = F.array_contains(F.collect_set(leaves_quote_open(text)), True)
    file_info = materialize(
        lines.filter(text != "")
        .groupBy("file")
        .agg(
            F.min_by(text, F.struct("split", "row")).alias("header"),
            has_multiline_field.alias("spans_lines"),
        )
    )
    # Safe to collect: the result is no larger than Spark's own listing of the input files.
    if multiline_files := [
        row.file for row in file_info.filter("spans_lines").select("file").collect()
    ]:
        records = _rejoin_records(_read_lines_with_breaks(spark, path, multiline_files))
        lines = lines.filter(~F.col("file").isin(multiline_files)).unionByName(records)
    return parse_by_header(lines, file_info.select("file", "header"))


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read typed lots from an export, or from any history CSV using its own header.

    Unparseable values become null. A record that doesn't match its header fails the read.
    """
    if uses_editions(spark, path):
        reader = spark.read.schema(_string_schema(list(HEADINGS.values()))).options(
            **CSV_DIALECT,
            header=True,
            enforceSchema=False,
            multiLine=True,
            lineSep="\n",
        )
        return cast_lot_columns(
            reader.csv(live_folders(spark, path)).toDF(*LOT_COLUMNS)
        )
    error_message = F.concat(F.lit("A record doesn't fit the header of "), "file")
    is_valid = F.assert_true(F.col("malformed").isNull(), error_message).isNull()
    return (
        read_history_records(spark, path)
        .filter(F.col("is_record") & is_valid)
        .select(*LOT_COLUMNS)
    )


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a download log with Saleyard and Report Date columns; ``seq`` is the row order."""
    reader = spark.read.schema(_string_schema([HEADINGS[name] for name in REPORT_KEY]))
    df = reader.options(**CSV_DIALECT, header=True, enforceSchema=False).csv(path)
    return _number_in_file_order(df.toDF("saleyard", "raw_date"), "seq")


def read_favourites_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a user column followed by any number of favourites; ``line_no`` is the row order.

    The header only determines the number of columns. All columns are read as strings.
    """
    df = spark.read.options(**CSV_DIALECT, header=True).csv(path)
    slot_columns = (f"favourite_{slot}" for slot in range(1, len(df.columns)))
    return _number_in_file_order(df.toDF("user_name", *slot_columns), "line_no")
