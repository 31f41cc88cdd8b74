"""Cluster saleyards by their category mix, using k-means on sparse vectors.

Profiles and centroids are DataFrames with one row per category, so there is no limit on the number
of saleyards or categories, and only a few values per centroid are collected to the driver. MLlib's
k-means uses one random initialisation that depends on partitioning, and with few clusters it often
converges to a poor local optimum. This module evaluates several deterministic initialisations in
parallel and iterates the best one to convergence.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from yardbook.functions.numbers import is_positive
from yardbook.operators.joins import join_on
from yardbook.operators.lots import clean_labels
from yardbook.storage import materialize, no_rows

_NUM_STARTS = 16
_SEGMENTS_SCHEMA = "saleyard string, heads double, segment int, distance double"
_CENTROID_KEYS = ["start", "segment"]
_PROFILE_COLUMNS = ["profile", "saleyards", "own_length"]
# Squared-distance terms total at most 4 in magnitude, so at this scale they sum exactly in a long.
_SQUARED_DISTANCE_UNIT = 2.0**-56


def _exact_sum(value: Column, window: WindowSpec | None = None) -> Column:
    """Sum as decimals so that the result doesn't depend on row order."""
    total = F.sum(value.cast("decimal(28, 15)"))
    return (total.over(window) if window else total).cast("double")


def _category_shares(lots: DataFrame) -> DataFrame:
    """Compute each category's ``share`` of a saleyard's ``heads``; ``profile`` hashes the mix."""
    saleyard_window = Window.partitionBy("saleyard")
    share = F.col("share")
    return (
        clean_labels(lots.filter(is_positive(F.col("head_count"))))
        .groupBy("saleyard", "category")
        .agg(F.sum("head_count").alias("sold"))
        .withColumn("heads", F.sum("sold").over(saleyard_window))
        .withColumn("share", F.nanvl(F.col("sold") / F.col("heads"), F.lit(1.0)))
        .withColumn(
            "profile", F.bit_xor(F.xxhash64("category", share)).over(saleyard_window)
        )
        .withColumn("own_length", _exact_sum(share**2, saleyard_window))
    )


def _explode_centroids(centres: list[Row]) -> Column:
    """Explode a small centroid list into rows with squared norm ``length`` and optional ``seed``."""
    structs_sql = ", ".join(
        f"named_struct('start', {centre.start}, 'segment', {centre.segment}, "
        f"'length', {centre.length!r}D, 'seed', bigint({'NULL' if centre.seed is None else centre.seed}))"
        for centre in centres
    )
    return F.expr(f"inline(array({structs_sql}))")


def _assign_clusters(
    points: DataFrame, means: DataFrame, centres: list[Row]
) -> DataFrame:
    """Find the nearest ``segment`` and its squared distance (``gap``) per profile and start.

    The squared distance is the sum of the squared norms minus twice the dot product. A seed's
    distance to itself is forced negative so that rounding errors cannot leave its cluster empty.
    """
    is_seed = F.col("profile") == F.col("seed")
    squared_norm_sum = F.when(is_seed, -1.0).otherwise(
        F.col("own_length") + F.col("length")
    )
    norm_terms = (
        points.filter("is_first")
        .select(*_PROFILE_COLUMNS, _explode_centroids(centres))
        .withColumn("term", squared_norm_sum)
    )
    dot_terms = points.join(means, "category").withColumn(
        "term", -2 * F.col("share") * F.col("mean")
    )
    terms = [
        df.select(*_PROFILE_COLUMNS, *_CENTROID_KEYS, "term")
        for df in (norm_terms, dot_terms)
    ]
    return (
        DataFrame.union(*terms)
        .groupBy(*_PROFILE_COLUMNS, *_CENTROID_KEYS)
        .agg(
            (
                F.sum((F.col("term") / _SQUARED_DISTANCE_UNIT).cast("long"))
                * _SQUARED_DISTANCE_UNIT
            ).alias("gap")
        )
        .groupBy(*_PROFILE_COLUMNS, "start")
        .agg(F.min(F.struct("gap", "segment")).alias("nearest"))
        .select(*_PROFILE_COLUMNS, "start", "nearest.*")
    )


def _init_clusters(points: DataFrame, num_segments: int) -> DataFrame:
    """Assign profiles to k-means++ seeds, sampled by squared distance to the nearest prior seed."""
    starts = F.explode(F.sequence(F.lit(1), F.lit(_NUM_STARTS))).alias("start")
    assignments = points.filter("is_first").select(
        *_PROFILE_COLUMNS, starts, F.lit(1.0).alias("gap")
    )
    seeds: list[Row] = []
    for segment in range(num_segments):
        uniform_sample = (
            F.pmod(F.xxhash64("profile", "start", F.lit(segment)), F.lit(2**52)) + 0.5
        ) / 2**52
        sampling_key = -F.ln(uniform_sample) / (
            F.col("saleyards") * F.greatest("gap", F.lit(1e-15))
        )
        candidate = F.struct(
            sampling_key,
            F.col("profile").alias("seed"),
            F.col("own_length").alias("length"),
        )
        sampled = (
            assignments.filter("gap > -1")
            .groupBy("start")
            .agg(F.min(candidate).alias("first"))
        )
        new_seeds = sampled.select(
            "start", F.lit(segment).alias("segment"), "first.*"
        ).collect()
        if not new_seeds:
            break
        seeds += new_seeds
        means = (
            points.filter(F.col("profile").isin([row.seed for row in seeds]))
            .select(
                "profile",
                "category",
                F.col("share").alias("mean"),
                _explode_centroids(seeds),
            )
            .filter(F.col("profile") == F.col("seed"))
        )
        assignments = _assign_clusters(
            points, means.select(*_CENTROID_KEYS, "category", "mean"), seeds
        )
    return assignments


def _update_centroids(
    points: DataFrame, assignments: DataFrame
) -> tuple[DataFrame, list[Row]]:
    """Return each cluster's ``mean`` share per category, and centroids with ``members`` counts."""
    weight = F.col("saleyards")
    member_count = F.sum(F.sum(F.when(F.col("is_first"), weight))).over(
        Window.partitionBy(_CENTROID_KEYS)
    )
    means = materialize(
        points.join(assignments.select("profile", *_CENTROID_KEYS), "profile")
        .groupBy(*_CENTROID_KEYS, "category")
        .agg(
            _exact_sum(F.col("share") * weight).alias("mean"),
            member_count.alias("members"),
        )
        .withColumn("mean", F.col("mean") / F.col("members"))
    )
    centres = means.groupBy(*_CENTROID_KEYS, "members").agg(
        _exact_sum(F.col("mean") ** 2).alias("length"), F.lit(None).alias("seed")
    )
    return means, sorted(centres.collect())


def _explained_sum_of_squares(centres: list[Row]) -> float:
    """Return the profiles' total squared norm minus the within-cluster sum of squares."""
    return sum(centre.members * centre.length for centre in centres)


def _fit_kmeans(points: DataFrame, num_segments: int) -> tuple[DataFrame, DataFrame]:
    """Return the best start's assignments and means at convergence, or before a cluster empties."""
    assignments = _init_clusters(points, num_segments)
    means, centres = _update_centroids(points, assignments)
    centres_by_start = defaultdict(list)
    for centre in centres:
        centres_by_start[centre.start].append(centre)
    centres = max(centres_by_start.values(), key=_explained_sum_of_squares)
    assignments, means = (
        df.filter(F.col("start") == centres[0].start) for df in (assignments, means)
    )
    while True:
        new_assignments = _assign_clusters(points, means, centres)
        new_means, new_centres = _update_centroids(points, new_assignments)
        if len(new_centres) < len(centres) or _explained_sum_of_squares(
            new_centres
        ) <= _explained_sum_of_squares(centres):
            return assignments, means
        assignments, means, centres = new_assignments, new_means, new_centres


def saleyard_segments(lots: DataFrame, segments: int = 5) -> DataFrame:
    """Return each saleyard's ``segment`` and its Euclidean ``distance`` from the centroid."""
    shares = materialize(_category_shares(lots))
    if shares.isEmpty():
        return no_rows(lots.sparkSession, _SEGMENTS_SCHEMA)
    is_first = F.col("category") == F.min("category").over(
        Window.partitionBy("profile")
    )
    grouped_shares = shares.groupBy("profile", "own_length", "category", "share")
    points = materialize(
        grouped_shares.agg(F.count("*").alias("saleyards"), is_first.alias("is_first"))
    )
    assignments, means = _fit_kmeans(points, segments)

    mean = F.col("mean")
    segment_window = Window.partitionBy("segment")
    means = means.withColumns(
        {
            "length": F.sum(mean**2).over(segment_window),
            "axes": F.count("*").over(segment_window),
        }
    )
    # A saleyard has no rows for categories it didn't sell; each contributes its squared mean.
    missing_category_term = F.when(
        F.count("*") < F.max("axes"), F.max("length") - F.sum(mean**2)
    )
    distance = F.sqrt(
        F.sum((F.col("share") - mean) ** 2)
        + F.greatest(missing_category_term, F.lit(0.0))
    )
    assigned_shares = join_on(
        shares, assignments.select("profile", "segment"), ["profile"]
    )
    return (
        join_on(assigned_shares, means, ["segment", "category"])
        .groupBy("saleyard", "heads", "segment")
        .agg(distance.alias("distance"))
    )
