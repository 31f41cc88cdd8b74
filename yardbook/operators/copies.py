"""Detect reports duplicated across saleyards, as happens when a page fails to refresh.

A report's *content* is the unordered set of its distinct lines. Lines and contents are compared by
128-bit fingerprints, which are built by partial aggregation, so no report is ever collected into a
single task.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.operators.joins import join_on, sharded_join
from yardbook.operators.lots import clean_lots
from yardbook.operators.ordered import number_rows
from yardbook.schema import MEASURES, REPORT_KEY, STOCK_LABELS
from yardbook.storage import materialize

_HASH_COLUMNS = ("line_high", "line_low")
_LINE_KEY = ("report_date", *_HASH_COLUMNS)
_GROUP_KEY = ("report_date", "first_saleyard")
_PAIR_KEY = (
    "report_date",
    "first_saleyard_a",
    "first_saleyard_b",
    "line_count_a",
    "line_count_b",
)


def _line_fingerprints(lots: DataFrame) -> DataFrame:
    """Compute a fingerprint for each line of every dated report.

    Hashing skips nulls, so they are replaced with NaN to stop (null, 5) colliding with (5, null).
    """
    line_cols = [
        *STOCK_LABELS,
        *(F.coalesce(name, F.lit(math.nan)) + 0.0 for name in MEASURES),
    ]
    hashes = (
        F.xxhash64(F.lit(hash_col), *line_cols).alias(hash_col)
        for hash_col in _HASH_COLUMNS
    )
    dated_lots = clean_lots(lots.filter(F.col("report_date").isNotNull()))
    return dated_lots.select(*REPORT_KEY, *hashes)


def _group_equal_reports(lines: DataFrame) -> DataFrame:
    """Label reports with the ``first_saleyard`` and ``group_size`` of their same-day duplicates."""
    reports = lines.groupBy(*REPORT_KEY).agg(
        F.count("*").alias("line_count"),
        *(F.bit_xor(name).alias(name) for name in _HASH_COLUMNS),
    )
    content_keys = [*_LINE_KEY, "line_count"]
    groups = reports.groupBy(*content_keys).agg(
        F.min("saleyard").alias("first_saleyard"), F.count("*").alias("group_size")
    )
    grouped = join_on(reports, groups, content_keys)
    return grouped.select(*REPORT_KEY, "first_saleyard", "group_size", "line_count")


def copied_reports(lots: DataFrame) -> DataFrame:
    """Return reports with the same date and content as another saleyard's report.

    Identical reports have the same minimum and maximum fingerprint, regardless of duplicate lines.
    A first pass shuffles only those bounds, so only the few candidates' lines are deduplicated.
    """
    lines = _line_fingerprints(lots)
    bounds = lines.groupBy(*REPORT_KEY).agg(
        F.min(_HASH_COLUMNS[0]).alias("lowest"),
        F.max(_HASH_COLUMNS[0]).alias("highest"),
    )
    blocking_keys = ["report_date", "lowest", "highest"]
    shared_bounds = bounds.groupBy(blocking_keys).count().filter(F.col("count") > 1)
    candidates = materialize(
        join_on(bounds, shared_bounds, blocking_keys, "left_semi").select(*REPORT_KEY)
    )
    candidate_lines = join_on(lines, candidates, REPORT_KEY, "left_semi").distinct()
    return _group_equal_reports(candidate_lines).filter(F.col("group_size") > 1)


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    names = ("saleyard", "first_saleyard", "line_count", "rank")
    return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in names})


def _meets_threshold(count: Column, share: Fraction, total: Column) -> Column:
    """Check ``count / total >= share`` in integers, so rounding cannot drop a boundary pair."""
    return count * share.denominator >= total * share.numerator


def _candidates(shared: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate a superset of the content pairs that meet the threshold, smaller content first.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008). Each content's lines are
    ranked by descending frequency. If two contents share n lines, the rarest of those has a rank of
    at least n in both. The threshold implies a minimum n, so only lines with at least that rank are
    joined, which prevents boilerplate lines from causing a join explosion.
    """
    ranked = number_rows(
        shared, "rank", ["rarity", *_HASH_COLUMNS], within=_GROUP_KEY
    ).drop("rarity")
    rank = F.col("rank")
    size = F.col("line_count")
    overlap_ratio = threshold / (1 + threshold)
    smaller = _add_column_suffix(
        ranked.filter(_meets_threshold(rank, 2 * overlap_ratio, size)), "a"
    )
    larger = _add_column_suffix(
        ranked.filter(_meets_threshold(rank, threshold, size)), "b"
    )
    size_a = F.col("line_count_a")
    size_b = F.col("line_count_b")
    a_sorts_first = F.col("first_saleyard_a") < F.col("first_saleyard_b")
    return (
        join_on(smaller, larger, _LINE_KEY)
        .filter((size_a < size_b) | ((size_a == size_b) & a_sorts_first))
        .filter(
            _meets_threshold(
                F.least("rank_a", "rank_b"), overlap_ratio, size_a + size_b
            )
        )
        .select(*_PAIR_KEY)
        .distinct()
    )


def _similar_groups(shared: DataFrame, threshold: Fraction) -> DataFrame:
    """Count shared lines per candidate pair and keep the pairs that meet the Jaccard threshold."""
    lines = shared.select("first_saleyard", *_LINE_KEY)
    candidates = _candidates(shared, threshold)
    lines_a = join_on(
        _add_column_suffix(lines, "a"), candidates, ["report_date", "first_saleyard_a"]
    )
    intersection = join_on(
        lines_a,
        _add_column_suffix(lines, "b"),
        ["first_saleyard_b", *_LINE_KEY],
        "left_semi",
    )
    union_size = F.col("line_count_a") + F.col("line_count_b") - F.col("shared_lines")
    return (
        intersection.groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("shared_lines"))
        .withColumn("all_lines", union_size)
        .filter(_meets_threshold(F.col("shared_lines"), threshold, F.col("all_lines")))
        .drop("line_count_a", "line_count_b")
    )


def near_copied_reports(
    lots: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return same-day report pairs whose lines have a Jaccard similarity of at least ``threshold``.

    The search uses one representative report per distinct content, and only lines that occur in
    multiple reports. Exact duplicates are joined back at the end, so they cost only their output.
    """
    lines = materialize(_line_fingerprints(lots).distinct())
    reports = materialize(_group_equal_reports(lines))
    repeated = (
        lines.groupBy(*_LINE_KEY)
        .agg((-F.count("*")).alias("rarity"))
        .filter("rarity < -1")
    )
    representatives = reports.filter(F.col("saleyard") == F.col("first_saleyard"))
    shared = join_on(
        join_on(lines, materialize(repeated), _LINE_KEY), representatives, REPORT_KEY
    )
    similar_pairs = _similar_groups(
        materialize(shared.drop("saleyard", "group_size")), threshold
    )
    exact_pairs = representatives.filter(F.col("group_size") > 1).select(
        "report_date",
        F.col("first_saleyard").alias("first_saleyard_a"),
        F.col("first_saleyard").alias("first_saleyard_b"),
        F.col("line_count").alias("shared_lines"),
        F.col("line_count").alias("all_lines"),
    )
    members = reports.select("saleyard", *_GROUP_KEY)
    group_pairs = similar_pairs.unionByName(exact_pairs)
    left_members = materialize(
        join_on(
            _add_column_suffix(members, "a"),
            group_pairs,
            ["report_date", "first_saleyard_a"],
        )
    )
    a, b = F.col("saleyard_a"), F.col("saleyard_b")
    return (
        sharded_join(
            left_members,
            _add_column_suffix(members, "b"),
            ["report_date", "first_saleyard_b"],
            "saleyard_a",
        )
        .filter((F.col("first_saleyard_a") != F.col("first_saleyard_b")) | (a < b))
        .select(
            "report_date",
            F.least(a, b).alias("saleyard_a"),
            F.greatest(a, b).alias("saleyard_b"),
            "shared_lines",
            (F.col("shared_lines") / F.col("all_lines")).alias("similarity"),
        )
    )
