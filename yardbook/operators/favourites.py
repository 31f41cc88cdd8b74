"""Users' favourite saleyards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slot_columns(favourites: DataFrame) -> list[str]:
    """Return the names of all ranked saleyard columns in a wide favourites table."""
    return [name for name in favourites.columns if name not in ("line_no", "user_name")]


def favourite_lists(favourites: DataFrame) -> DataFrame:
    """Return one row per user with ``saleyards``, the non-empty slots of their first row, in order.

    List length is bounded by the table width. Names are not cleaned or deduplicated.
    """
    slots = F.array(*slot_columns(favourites)).cast("array<string>")
    non_empty_slots = F.filter(slots, lambda slot: slot != "")
    return (
        favourites.filter(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(F.min_by(non_empty_slots, "line_no").alias("saleyards"))
    )


def ranked_favourites(favourites: DataFrame) -> DataFrame:
    """Return one row per user and favourite, with its 1-based ``rank``."""
    return (
        favourite_lists(favourites)
        .select("user_name", F.posexplode("saleyards").alias("slot", "saleyard"))
        .select("user_name", (F.col("slot") + 1).alias("rank"), "saleyard")
    )


def followed_saleyards(favourites: DataFrame) -> DataFrame:
    """Return one row per user and distinct favourite."""
    saleyard = F.explode(F.array_distinct("saleyards")).alias("saleyard")
    return favourite_lists(favourites).select("user_name", saleyard)


def get_user_favourites(favourites: DataFrame, user: str) -> list[str]:
    """Fetch a user's ordered favourites as a single row. Return ``[]`` for an unknown user."""
    row = favourite_lists(favourites.filter(F.col("user_name") == user)).first()
    return row.saleyards if row else []
