"""Build the options for the dashboard's four filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.operators.lots import clean_labels
from yardbook.operators.ordered import number_rows
from yardbook.operators.selection import Selection
from yardbook.schema import LABELS


def filter_options(
    lots: DataFrame,
    selection: Selection,
    favourites: Sequence[str] = (),
    facets: Sequence[str] = LABELS,
) -> DataFrame:
    """Return each facet's values in the date window, filtered only by the preceding facets.

    Favourite saleyards are included even without recent lots; ``has_data`` flags the values that
    have any. ``default_rank`` is a favourite's position in the user's list, which sets the
    preselection order. ``position`` numbers a facet's values in lexicographic order.
    """
    facet_columns = (
        F.when(selection.matches(LABELS[: LABELS.index(facet)]), F.col(facet)).alias(
            facet
        )
        for facet in facets
    )
    values = (
        clean_labels(lots.filter(selection.in_window()))
        .select(*facet_columns)
        .unpivot([], list(facets), "facet", "value")
        .filter(F.col("value").isNotNull())
        .withColumn("has_data", F.lit(True))
    )
    favourites_array = F.lit(list(favourites)).cast("array<string>")
    favourite_options = lots.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit("saleyard").alias("facet"),
        F.explode(favourites_array).alias("value"),
        F.lit(False).alias("has_data"),
    )
    options = (
        values.unionByName(favourite_options)
        .groupBy("facet", "value")
        .agg(F.max("has_data").alias("has_data"))
    )
    rank = F.array_position(favourites_array, F.col("value")).cast("int")
    return number_rows(options, "position", ["value"], within=["facet"]).select(
        "facet",
        "value",
        F.col("position").cast("int"),
        "has_data",
        F.when((F.col("facet") == "saleyard") & (rank > 0), rank).alias("default_rank"),
    )
