"""Lots partitioned by stock category, with one output *sheet* per category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.text import folder_name, sheet_name
from yardbook.operators.ranges import count_up_to_task_limit, fits_one_task
from yardbook.schema import LOT_COLUMNS, LOTS
from yardbook.sources.editions import live_folders, write_edition
from yardbook.storage import session_setting

_FOLDER_COLUMN = "sheet_folder"
_MAX_OPEN_SHEETS = 64


def write_sheets(
    lots: DataFrame, root: str, overwrite: bool = True, label: str | None = None
) -> None:
    """Publish the lots with a non-null category, partitioned by sheet.

    Replaces the previous output, or appends to it if ``overwrite`` is False. ``sheet`` is kept as a
    data column, since folder names can't preserve blank names, slashes or accents.

    Small inputs are rebalanced by sheet to reduce the file count. Large inputs skip the shuffle and
    sort: each task keeps one writer open per sheet, and sorts only beyond ``_MAX_OPEN_SHEETS``.
    """
    spark = lots.sparkSession
    df = lots.filter(F.col("category").isNotNull())
    df = df.select(*LOT_COLUMNS, sheet_name(F.col("category")).alias("sheet"))
    if fits_one_task(count_up_to_task_limit(lots)):
        df = df.hint("rebalance", "sheet")
    df = df.withColumn(_FOLDER_COLUMN, folder_name(F.col("sheet")))
    writer = df.write.format("parquet").partitionBy(_FOLDER_COLUMN)
    with session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_SHEETS)
    ):
        write_edition(spark, writer, root, "replace" if overwrite else "add", label)


def read_sheets(spark: SparkSession, root: str, sheet: str | None = None) -> DataFrame:
    """Read all currently published sheets, or only the partition for ``sheet``."""
    reader = spark.read.schema(
        f"{LOTS}, sheet string, edition string, {_FOLDER_COLUMN} string"
    )
    df = reader.option("basePath", root).parquet(*live_folders(spark, root))
    if sheet is not None:
        df = df.filter(F.col(_FOLDER_COLUMN) == folder_name(F.lit(sheet)))
    return df.drop("edition", _FOLDER_COLUMN)
