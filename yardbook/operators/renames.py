"""Detect saleyard renames from sales history.

Candidate pairs are blocked on shared words to avoid comparing all pairs. A pair is a rename if
sales under the second name began soon after those under the first ended, on the same weekday and
with a similar stock mix. Market splits and mergers do not count as renames. Edit distance is
deliberately not used, because different towns are often one letter apart.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.text import clean_label, strip
from yardbook.operators.graph import connected_components
from yardbook.operators.joins import join_on, sharded_join
from yardbook.storage import materialize

# Stop words: generic market and place terms that don't identify a saleyard.
GENERIC_WORDS = (
    "and annex central centre co creek crossing district downs east exchange flat former greater "
    "junction livestock market mount mt new north old op prime regional saleyard saleyards selling "
    "showground south stock store the west"
).split()
# A word in more names than this is weaker evidence, so matches on rare words take precedence.
RARE_WORD_MAX_NAMES = 12
# Maximum gap between consecutive sales of an active market, including the summer break.
MAX_GAP_DAYS = 120
# Maximum stock mix difference beyond chance, in chi-square per lot; 4 means no overlap.
MIX_TOLERANCE = 0.4

_LATIN_LETTERS = "".join(map(chr, range(0xC0, 0x250)))
_BASE_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _LATIN_LETTERS
)


def spelling_key(name: Column) -> Column:
    """Normalize a name by lowercasing it and removing accents, punctuation and extra whitespace."""
    unaccented = F.translate(F.lower(name), _LATIN_LETTERS, _BASE_LETTERS)
    cleaned = F.replace(
        F.regexp_replace(unaccented, r"['\p{Pf}\p{M}]", ""), F.lit("&"), F.lit(" and ")
    )
    return F.trim(F.regexp_replace(cleaned, r"[^\p{L}\p{N}]+", " "))


def _first_non_outlier_day(dates: Column) -> Column:
    """Return the first of the sorted dates, or the second if the first is a misdated outlier."""
    first, second = F.get(dates, 0), F.get(dates, 1)
    is_outlier = (F.size(dates) > 2) & (F.abs(F.datediff(second, first)) > MAX_GAP_DAYS)
    return F.when(is_outlier, second).otherwise(first)


def build_name_profiles(lots: DataFrame) -> DataFrame:
    """Build a sales profile for each ``spelling`` from the dated lots.

    A profile has the most frequent name (``usual``), first and last sale dates (``opened`` and
    ``closed``), most common ``weekday``, lot count (``lots``) and a map of lot counts per category
    (``mix``).
    """
    dated_lots = lots.filter(F.col("report_date").isNotNull())
    grouping_sets = [["saleyard", "report_date"], ["saleyard", "category"]]
    raw_counts = dated_lots.groupingSets(
        grouping_sets, "saleyard", "report_date", "category"
    ).count()
    keyed_counts = raw_counts.withColumn("spelling", spelling_key(F.col("saleyard")))
    counts = materialize(keyed_counts).filter(F.col("spelling") != "")
    by_date = counts.filter("report_date IS NOT NULL")
    by_category = counts.filter("report_date IS NULL")

    dates = F.sort_array(F.collect_list("report_date"))
    # Treat a day with a small fraction of the median lot count as misfiled rows, not a sale.
    is_sale = 4 * F.sum("count") > F.median(F.sum("count")).over(
        Window.partitionBy("spelling")
    )
    schedules = (
        by_date.groupBy("spelling", "report_date")
        .agg(is_sale.alias("is_sale"))
        .filter("is_sale")
        .groupBy("spelling")
        .agg(
            _first_non_outlier_day(dates).alias("opened"),
            _first_non_outlier_day(F.reverse(dates)).alias("closed"),
            F.mode(F.weekday("report_date"), deterministic=True).alias("weekday"),
        )
    )

    def count_lots_by(value: Column) -> DataFrame:
        return by_category.groupBy("spelling", value.alias("value")).agg(
            F.sum("count").alias("lots")
        )

    mixes = count_lots_by(F.lower(clean_label(F.col("category")))).groupBy("spelling")
    names = count_lots_by(strip(F.col("saleyard"))).groupBy("spelling")
    mix = F.map_from_entries(F.collect_list(F.struct("value", "lots"))).alias("mix")
    usual_name = F.max(F.struct("lots", "value"))["value"].alias("usual")
    return schedules.join(names.agg(usual_name), "spelling").join(
        mixes.agg(mix, F.sum("lots").alias("lots")), "spelling"
    )


def _mix_difference(old: Column, new: Column) -> Column:
    """Return chi-square between two mixes, minus its expected value, normalized for sample size."""

    def chi_square_term(_: Column, old_count: Column, new_count: Column) -> Column:
        old_count = F.coalesce(old_count, F.lit(0))
        new_count = F.coalesce(new_count, F.lit(0))
        return (old_count / old["lots"] - new_count / new["lots"]) ** 2 / (
            old_count + new_count
        )

    terms = F.map_values(F.map_zip_with(old["mix"], new["mix"], chi_square_term))
    observed = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x) * (
        old["lots"] + new["lots"]
    )
    expected = (F.size(terms) - 1) * (1 / old["lots"] + 1 / new["lots"])
    return F.round(F.greatest(observed - expected, F.lit(0.0)), 9)


def _is_unambiguous_match(side: str, other_side: str, nearest_first: Column) -> Column:
    """Check that a candidate is the nearest and its active period doesn't overlap the next one's."""
    window = Window.partitionBy(f"{other_side}.spelling").orderBy(
        nearest_first, f"{side}.spelling"
    )
    opened = F.col(f"{side}.opened")
    closed = F.col(f"{side}.closed")
    overlaps_next = (F.lead(opened).over(window) < closed) & (
        F.lead(closed).over(window) > opened
    )
    return (F.row_number().over(window) == 1) & ~F.coalesce(overlaps_next, F.lit(False))


def _candidates(profiles: DataFrame) -> DataFrame:
    """Pair ``old`` and ``new`` profiles by weekday, once per shared word, flagging ``rare`` words.

    Dates are bucketed into periods of ``MAX_GAP_DAYS``, so a successor opens in the period in which
    its predecessor closed, or in the next.
    """
    word = F.explode(
        F.array_except(F.split("spelling", " "), F.lit(GENERIC_WORDS))
    ).alias("word")
    tokenized = profiles.select(F.struct("*").alias("name"), "weekday", word).filter(
        F.length("word") > 1
    )
    shared_words = tokenized.groupBy("word").count().filter(F.col("count") > 1)
    word_index = materialize(join_on(tokenized, shared_words, ["word"]))

    def to_period(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / MAX_GAP_DAYS)

    join_period = F.explode(
        F.sequence(to_period("name.closed"), to_period("name.closed") + 1)
    )
    old = word_index.select(
        F.col("name").alias("old"), "word", "weekday", join_period.alias("period")
    )
    new = word_index.select(
        *(
            F.col("name").alias("new"),
            "word",
            "weekday",
            to_period("name.opened").alias("period"),
        ),
        (F.col("count") <= RARE_WORD_MAX_NAMES).alias("rare"),
    )
    return sharded_join(old, new, ["word", "weekday", "period"], "old.spelling")


def _is_strongest_match(side: str) -> Column:
    """Check that a pair shares a rare word, or that the name on ``side`` has no rare-word match."""
    return F.col("rare") == F.max("rare").over(Window.partitionBy(f"{side}.spelling"))


def detect_renames(profiles: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` profile of each rename, with their ``mix_difference``.

    ``profiles`` is the output of ``build_name_profiles``.
    """
    old, new = F.col("old"), F.col("new")
    return (
        _candidates(profiles)
        .filter(F.datediff(new["opened"], old["closed"]).between(0, MAX_GAP_DAYS))
        .filter((old["opened"] < new["opened"]) & (old["closed"] < new["closed"]))
        .groupBy(old["spelling"].alias("from"), new["spelling"].alias("to"))
        .agg(
            F.first(old).alias("old"),
            F.first(new).alias("new"),
            F.max("rare").alias("rare"),
        )
        .withColumn("mix_difference", _mix_difference(old, new))
        .filter(F.col("mix_difference") <= MIX_TOLERANCE)
        .withColumn(
            "strongest", _is_strongest_match("old") & _is_strongest_match("new")
        )
        .filter("strongest")
        .withColumn(
            "only_heir", _is_unambiguous_match("new", "old", new["opened"].asc())
        )
        .withColumn(
            "only_forerunner", _is_unambiguous_match("old", "new", old["closed"].desc())
        )
        .filter("only_heir AND only_forerunner")
        .select("old", "new", "mix_difference")
    )


def resolve_current_names(profiles: DataFrame, renames: DataFrame) -> DataFrame:
    """Map each ``spelling`` to its ``usual`` name and the ``current`` name of its rename chain."""
    endpoints = F.col("old.spelling"), F.col("new.spelling")
    edges = renames.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    )
    components = connected_components(edges).withColumnRenamed("node", "spelling")
    market_window = Window.partitionBy(F.coalesce("root", "spelling"))
    current_name = F.max_by("usual", "closed").over(market_window).alias("current")
    return profiles.join(components, "spelling", "left").select(
        "spelling", "usual", current_name
    )


def saleyard_renames(lots: DataFrame) -> DataFrame:
    """Return one row per rename, with its evidence and the current ``saleyard`` name."""
    profiles = materialize(build_name_profiles(lots))
    renames = materialize(detect_renames(profiles))
    current_names = resolve_current_names(profiles, renames)
    return renames.join(
        current_names, F.col("old.spelling") == F.col("spelling")
    ).select(
        F.col("old.usual").alias("former_name"),
        F.col("new.usual").alias("next_name"),
        F.col("current").alias("saleyard"),
        F.col("old.closed").alias("last_sale"),
        F.col("new.opened").alias("next_sale"),
        "mix_difference",
    )
