"""Connected components, using the alternating star algorithm of Kiveris et al. (2014).

Plain label propagation needs one iteration per edge of the longest path. Reconnecting neighbours to
their minimum common neighbour instead shortens every path by a constant factor per iteration, and
never increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.operators.joins import join_on
from yardbook.storage import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    joined = join_on(
        edges.withColumnRenamed("low", "node"), min_neighbours, ["node"], "left"
    )
    return joined.select(F.coalesce("lowest", "node").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_on(edges, min_neighbours, ["high"])
    return joined.select(
        F.col("lowest").alias("low"), new_high.alias("high")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("all"), F.sum("is_high").alias("lower")
    )
    return degrees.filter((F.col("lower") > 0) & (F.col("all") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given distinct edges with ``low`` < ``high``.

    The root is the component's minimum node and has no row of its own.
    """
    edges = materialize(edges.select("low", "high"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
