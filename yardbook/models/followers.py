"""Saleyard clustering and recommendations based on co-occurrence in users' favourites.

Pairs are generated only within each user's list, which the favourites table limits to a few slots.
The pair count therefore grows linearly with the number of users, regardless of saleyard popularity.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardbook.operators.favourites import favourite_lists, slot_columns
from yardbook.operators.graph import connected_components
from yardbook.operators.joins import join_on
from yardbook.storage import materialize


def _count_followers(user_lists: DataFrame) -> DataFrame:
    exploded = user_lists.select(F.explode("saleyards").alias("saleyard"))
    return exploded.groupBy("saleyard").agg(F.count("*").alias("followers"))


def _count_shared_followers(user_lists: DataFrame) -> DataFrame:
    """Count shared followers (``both``) for each ordered (``saleyard``, ``other``) pair."""
    return (
        user_lists.withColumn("saleyard", F.explode("saleyards"))
        .withColumn("other", F.explode(F.array_remove("saleyards", F.col("saleyard"))))
        .groupBy("saleyard", "other")
        .agg(F.count("*").alias("both"))
    )


def saleyard_circuits(
    favourites: DataFrame, min_users: int = 2, min_jaccard: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Group saleyards into local markets, each labelled by its lexicographically first saleyard.

    Two saleyards share an edge if at least ``min_users`` follow both and the Jaccard similarity of
    their followers is at least ``min_jaccard``. Each connected component is a circuit.
    """
    user_lists = materialize(
        favourite_lists(favourites).select(
            F.array_distinct("saleyards").alias("saleyards")
        )
    )
    follower_counts = materialize(_count_followers(user_lists))
    intersection_size = F.col("both")
    union_size = F.col("followers") + F.col("other_followers") - intersection_size
    edges = (
        _count_shared_followers(user_lists)
        .filter((F.col("saleyard") < F.col("other")) & (intersection_size >= min_users))
        .join(follower_counts, "saleyard")
        .join(follower_counts.toDF("other", "other_followers"), "other")
        .filter(
            intersection_size * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )
        .select(F.col("saleyard").alias("low"), F.col("other").alias("high"))
    )
    components = connected_components(edges).toDF("saleyard", "circuit")
    circuit_sizes = components.groupBy("circuit").agg(
        (F.count("*") + 1).alias("circuit_size")
    )
    assignments = follower_counts.join(components, "saleyard", "left").withColumn(
        "circuit", F.coalesce("circuit", "saleyard")
    )
    return join_on(assignments, circuit_sizes, ["circuit"], "left").fillna(
        {"circuit_size": 1}
    )


def _top_n_per_group(scored: DataFrame, group_col: str, top_n: int) -> DataFrame:
    rank_window = Window.partitionBy(group_col).orderBy(F.desc("score"), "other")
    return scored.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top_n
    )


def _rank_recommendations(
    user_lists: DataFrame, top_n: int, num_slots: int
) -> DataFrame:
    """Return each user's top recommended saleyards (``other``) with their ``rank``.

    A candidate's score is the highest fraction of any one favourite's followers who also follow it.
    Because the score is a maximum, pruning to each favourite's top ``top_n + num_slots`` neighbours
    does not change the result. Remaining positions fall back to the most followed saleyards.
    """
    follower_counts = materialize(_count_followers(user_lists))
    scored = _count_shared_followers(user_lists).join(follower_counts, "saleyard")
    scored = scored.select(
        "saleyard", "other", (F.col("both") / F.col("followers")).alias("score")
    )
    neighbours = _top_n_per_group(scored, "saleyard", top_n + num_slots).drop("rank")
    exploded = user_lists.withColumn("saleyard", F.explode("saleyards"))
    related = join_on(exploded, neighbours, ["saleyard"])

    most_followed = follower_counts.orderBy(F.desc("followers"), "saleyard").take(
        top_n + num_slots
    )
    popular = F.lit([row.saleyard for row in most_followed]).cast("array<string>")
    fallbacks = user_lists.select("*", F.posexplode(popular).alias("place", "other"))
    candidates = (
        related.drop("saleyard")
        .unionByName(fallbacks.withColumn("score", -F.col("place")).drop("place"))
        .filter(~F.array_contains("saleyards", F.col("other")))
        .groupBy("user_name", "hidden", "other")
        .agg(F.max("score").alias("score"))
    )
    return _top_n_per_group(candidates, "user_name", top_n)


def recommend_saleyards(
    favourites: DataFrame, top_n: int = 5, hide_from: int | None = 3
) -> DataFrame:
    """Return ranked recommendations of unfollowed saleyards for each user with a favourite.

    For leave-one-out evaluation, users with at least ``hide_from`` favourites have their last one
    held out, and ``is_hidden`` flags a recommendation that matches it. Pass None to train on all
    favourites.
    """
    saleyards = F.array_distinct("saleyards")
    has_holdout = F.size(saleyards) >= hide_from if hide_from else F.lit(False)
    training = F.when(
        has_holdout, F.slice(saleyards, 1, F.size(saleyards) - 1)
    ).otherwise(saleyards)
    user_lists = (
        favourite_lists(favourites)
        .filter(F.size("saleyards") > 0)
        .select(
            "user_name",
            F.when(has_holdout, F.element_at(saleyards, -1)).alias("hidden"),
            training.alias("saleyards"),
        )
    )
    return _rank_recommendations(
        materialize(user_lists), top_n, len(slot_columns(favourites))
    ).select(
        "user_name",
        "rank",
        F.col("other").alias("saleyard"),
        F.col("other").eqNullSafe(F.col("hidden")).alias("is_hidden"),
    )
