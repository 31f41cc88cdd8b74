"""Entity resolution for saleyard names.

Two names are *spelling variants* if they differ only in case, accents, punctuation or whitespace.
One is a *former name* of another only if the sales history indicates a rename; see ``renames``.
The ledger and favourites contribute names, but are not used to detect renames.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.functions.text import strip
from yardbook.operators.favourites import followed_saleyards
from yardbook.operators.joins import join_on
from yardbook.operators.renames import (
    resolve_current_names,
    detect_renames,
    build_name_profiles,
    spelling_key,
)
from yardbook.storage import materialize

_COUNT_COLUMNS = ("lot_count", "ledger_entries", "followers")


def _count_name_usage(
    lots: DataFrame, ledger: DataFrame, favourites: DataFrame
) -> DataFrame:
    """Count the occurrences of each raw saleyard name in each source table."""
    source_dfs = (
        df.select(F.col("saleyard").alias("name"), F.lit(count_col).alias("table"))
        for count_col, df in zip(
            _COUNT_COLUMNS, (lots, ledger, followed_saleyards(favourites))
        )
    )
    return (
        reduce(DataFrame.unionByName, source_dfs)
        .groupBy("name")
        .agg(
            *(F.count_if(F.col("table") == name).alias(name) for name in _COUNT_COLUMNS)
        )
        .withColumn("spelling", spelling_key(F.col("name")))
    )


def match_saleyard_names(
    lots: DataFrame, ledger: DataFrame, favourites: DataFrame
) -> DataFrame:
    """Return one row per raw ``name``, with its canonical ``saleyard`` and ``match`` type.

    ``match`` is ``same``, ``spelling`` or ``former_name``. The canonical name is the most frequent
    spelling of the name the market last sold under. A name without sales is never merged with
    another, but if it is a market's name prefixed with "Old" or "Former", that market is returned
    as a ``suggestion``. The count columns give the name's occurrences in each table.
    """
    names = materialize(_count_name_usage(lots, ledger, favourites)).filter(
        F.col("spelling") != ""
    )
    profiles = materialize(build_name_profiles(lots))
    markets = materialize(resolve_current_names(profiles, detect_renames(profiles)))
    most_used = F.max(F.struct(*_COUNT_COLUMNS, strip(F.col("name")).alias("name")))[
        "name"
    ]
    preferred_spellings = names.groupBy("spelling").agg(most_used.alias("written"))
    suggestions = markets.selectExpr("spelling AS rest", "current AS suggestion")
    base_name = F.when(
        F.col("usual").isNull(), F.regexp_replace("spelling", "^(old|former) ", "")
    )
    name_lookup = (
        preferred_spellings.join(markets, "spelling", "left")
        .withColumn("rest", base_name)
        .join(suggestions, "rest", "left")
    )
    usual_name = F.coalesce("usual", "written")
    canonical_name = F.coalesce("current", "written")
    match_type = (
        F.when(F.col("name") == canonical_name, "same")
        .when(usual_name == canonical_name, "spelling")
        .otherwise("former_name")
    )
    return join_on(names, name_lookup, ["spelling"]).select(
        "name",
        canonical_name.alias("saleyard"),
        match_type.alias("match"),
        "suggestion",
        *_COUNT_COLUMNS
    )


def rename_saleyards(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Replace each ``saleyard`` with its canonical name from ``match_saleyard_names``."""
    name_mapping = matches.filter(F.col("match") != "same").select(
        F.col("name").alias("saleyard"), F.col("saleyard").alias("meant")
    )
    joined = join_on(df, materialize(name_mapping), ["saleyard"], "left")
    return joined.withColumn("saleyard", F.coalesce("meant", "saleyard")).drop("meant")
