"""Near-duplicate grouping using an exact Jaccard join of word n-grams over a prefix tree.

1. A document with too many unique n-grams cannot reach the threshold with any other. Counting one
   slice of the hash range prunes most documents. The remaining candidate sets are deduplicated.
2. N-grams are ordered globally, rarest first. The sets are sorted by prefix and partitioned into
   blocks of bounded size (the subtrees of one prefix tree), which co-locates near duplicates.
3. Each block is self-joined. Each set then probes the other blocks that share one of its prefix
   n-grams, unless it is already in the main (most common) group for that n-gram. The cost of a huge
   group of near duplicates is therefore linear in its size, and its pairs are never enumerated.

No step introduces false negatives. N-grams are compared by 57-bit hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from yardbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    mix,
    list_parent_indices,
)
from yardbook.llm.set_trie import Block, link_sets, sum_match_weights
from yardbook.llm.texts import (
    NOT_SPACE,
    WordTokeniser,
    TokenisedTexts,
    lower_ascii,
    map_texts,
)
from yardbook.operators.graph import connected_components
from yardbook.operators.joins import broadcast_if_small, join_on
from yardbook.operators.ordered import running_total
from yardbook.storage import drop_materialized, materialize, no_rows, releasing_shuffles

_HASH_BITS = 57
_SCREEN_MARGIN = Fraction(15, 100)
_SETS_PER_BLOCK = 1_024


def _shingle_sets(words: TokenisedTexts, length: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes. Short texts are padded to one n-gram."""
    counts = np.diff(words.bounds)
    offsets = lengths_to_offsets(counts + length)
    padded = np.zeros(offsets[-1] + length, np.uint64)
    positions = np.arange(len(words.codes)) + length * list_parent_indices(words.bounds)
    padded[positions] = words.hashes()[0][words.codes]
    ngrams = np.zeros(offsets[-1], np.uint64)
    for shift in range(length):
        ngrams = mix(ngrams + padded[shift : shift + len(ngrams)])
    ngrams = (ngrams >> 64 - _HASH_BITS).view(np.int64)

    sets = []
    for start, count in zip(offsets.tolist(), counts.tolist()):
        hashes = np.sort(ngrams[start : start + max(count - length + 1, min(count, 1))])
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def _shingle_documents(
    df: DataFrame, length: int, share: Fraction = Fraction(1)
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, ``fingerprint`` and ``tokens``.

    Only tokens in the lowest ``share`` of the hash range are kept.
    """
    tokenise = WordTokeniser(NOT_SPACE, lower_ascii)
    hash_cutoff = int(share * (1 << _HASH_BITS))

    def shingle(texts: list[str]) -> tuple[list[int], list[bytes], pa.ListArray]:
        sets = _shingle_sets(tokenise(texts), length)
        sampled = [hashes[: hashes.searchsorted(hash_cutoff)] for hashes in sets]
        tokens = to_list_array(
            np.concatenate(sampled), lengths_to_offsets(list(map(len, sampled)))
        )
        return (
            list(map(len, sets)),
            [xxh3_128_digest(hashes.tobytes()) for hashes in sets],
            tokens,
        )

    sets = map_texts(
        F.col("text"), shingle, "size long, fingerprint binary, tokens array<long>"
    )
    return df.withColumn("text", sets).select("*", "text.*").drop("text")


def _meets_min_overlap(shared: Column, threshold: Fraction) -> Column:
    """Check whether ``shared`` tokens meet the minimum overlap a set needs to match another."""
    return shared * threshold.denominator >= F.col("size") * threshold.numerator


def _select_candidates(sampled_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Prune sets with too many unique tokens and return one document per distinct remaining set."""
    unique_counts = (
        sampled_sets.select("set_id", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id"))
        .filter(F.col("holders") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("own"))
    )
    max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
    return (
        sampled_sets.filter(F.col("size") > 0)
        .join(unique_counts, "set_id", "left")
        .filter(_meets_min_overlap(max_overlap, threshold))
        .groupBy("fingerprint")
        .agg(
            F.min("set_id").alias("set_id"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
        )
    )


def _build_full_sets(texts: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    expected = candidates.withColumnRenamed("fingerprint", "wanted")
    sets = _shingle_documents(join_on(texts, expected, ["doc_id"]).distinct(), length)
    # Rows that share a doc_id may produce different sets, or the same set from different texts.
    matching = F.when(
        F.col("fingerprint") == F.col("wanted"), F.array(F.struct("size", "tokens"))
    )
    return sets.select("set_id", F.inline(matching)).dropDuplicates(["set_id"])


def _order_tokens_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets that could still match, with only their shared tokens, rarest first.

    A frequency bucket is packed into the bits above each hash, so a numeric sort gives this order.
    """
    tokens = sets.select("set_id", "size", F.explode("tokens").alias("token"))
    bucket = F.least(F.ceil(2 * F.log2("count")), F.lit(63)).alias("grade")
    buckets = (
        tokens.groupBy("token")
        .count()
        .filter(F.col("count") > 1)
        .select("token", bucket)
    )
    sort_key = F.shiftleft("grade", _HASH_BITS) + F.col("token")
    return (
        join_on(tokens, buckets, ["token"])
        .groupBy("set_id", "size")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("tokens"))
        .filter(_meets_min_overlap(F.size("tokens").cast("long"), threshold))
    )


def _assign_blocks(ordered_sets: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each set a ``block`` and ``weight``, and flag whether it is ``early`` in the block."""
    weight = F.greatest(F.size("tokens"), F.lit(block_tokens // _SETS_PER_BLOCK)).alias(
        "weight"
    )
    prefixes = ordered_sets.select(
        "set_id", weight, F.slice("tokens", 1, 4).alias("head")
    )
    midpoint = F.col("end") - F.col("weight") / 2
    return running_total(prefixes, "end", "weight", ["head", "set_id"]).select(
        "set_id",
        "weight",
        F.floor(midpoint / block_tokens).alias("block"),
        (
            midpoint % block_tokens < F.greatest("weight", F.lit(block_tokens / 16))
        ).alias("early"),
    )


def _to_block(sets: pa.Table) -> Block:
    columns = (sets[name].to_numpy() for name in ("size", "stored", "probing"))
    return Block(*from_list_array(sets["tokens"]), *columns)


def _find_links(
    roles: DataFrame, ordered_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join ``probing`` and ``stored`` sets by block and lane, emitting at most one edge per set."""

    def join_block(sets: pa.Table) -> pa.Table:
        sets = sets.sort_by("set_id")
        ids = sets["set_id"].to_numpy()
        roots = ids[link_sets(_to_block(sets), threshold)]
        return pa.table({"low": roots[roots != ids], "high": ids[roots != ids]})

    blocks = join_on(roles, ordered_sets, ["set_id"]).groupBy("block", "lane")
    return blocks.applyInArrow(join_block, "low long, high long")


def _assign_role(
    sets: DataFrame, lane: Column, stored: bool, probing: bool
) -> DataFrame:
    flags = F.lit(stored).alias("stored"), F.lit(probing).alias("probing")
    return sets.select("set_id", "block", lane.alias("lane"), *flags)


def _local_block_roles(assignments: DataFrame) -> DataFrame:
    """Assign each set to probe its own block.

    Sets flagged ``early`` also probe the previous block, to connect groups that span blocks.
    """
    lookback = assignments.filter("early").withColumn("block", F.col("block") - 1)
    return _assign_role(assignments, F.lit(0), True, True).union(
        _assign_role(lookback, F.lit(0), False, True)
    )


def _cross_block_probes(
    assignments: DataFrame,
    ordered_sets: DataFrame,
    groups: DataFrame,
    threshold: Fraction,
    spare_main: bool = True,
) -> DataFrame:
    """Find the other blocks in which each set may have a match outside its own group.

    Uses prefix filtering: the first token shared by matching sets must leave enough tokens in both
    to reach the threshold. Of two sets from different groups, at least one is outside that token's
    main (most common) group, so ``spare_main`` can safely skip probes from the main group.
    """
    num = threshold.numerator
    denom = threshold.denominator
    prefix_length = (
        F.size("tokens") - F.expr(f"(size * {num} + {denom - 1}) DIV {denom}") + 1
    )
    postings = (
        ordered_sets.withColumns(
            {"shared": F.size("tokens"), "tokens": F.slice("tokens", 1, prefix_length)}
        )
        .join(assignments, "set_id")
        .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("*", F.posexplode("tokens").alias("place", "token"))
        .select(
            *("token", "set_id", "size", "weight", "block"),
            F.coalesce("root", "set_id").alias("group"),
            (F.col("shared") - F.col("place")).cast("long").alias("left"),
        )
    )
    main_groups = (
        postings.groupBy("token", "group")
        .count()
        .groupBy("token")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("main"),
            F.count("*").alias("groups"),
        )
        .filter(F.col("groups") > 1)
    )
    shared_postings = materialize(join_on(postings, main_groups, ["token"]))
    targets = shared_postings.groupBy("token", F.col("block").alias("target")).agg(
        F.max("left").alias("most_left"), F.min("size").alias("least_size")
    )
    combined_size = F.col("size") + F.col("least_size")
    probes = (
        shared_postings.filter(F.col("group") != F.col("main"))
        if spare_main
        else shared_postings
    )
    return (
        join_on(probes, targets, ["token"])
        .filter(F.col("target") != F.col("block"))
        .filter(F.least("left", "most_left") * (num + denom) >= combined_size * num)
        .select("set_id", "weight", F.col("target").alias("block"))
        .distinct()
    )


def _away_roles(
    assignments: DataFrame, probes: DataFrame, block_tokens: int
) -> DataFrame:
    """Salt each block's probes into lanes of bounded size, replicating the block to every lane."""
    lane_counts = probes.groupBy("block").agg(
        F.ceil(F.sum("weight") / block_tokens).alias("lanes")
    )
    probe_lane = F.pmod(F.xxhash64("set_id"), F.col("lanes"))
    all_lanes = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    build_side = _assign_role(
        join_on(assignments, lane_counts, ["block"]), all_lanes, True, False
    )
    return build_side.union(
        _assign_role(join_on(probes, lane_counts, ["block"]), probe_lane, False, True)
    )


def _find_components(
    assignments: DataFrame,
    ordered_sets: DataFrame,
    threshold: Fraction,
    block_tokens: int,
) -> DataFrame:
    """Map each linked set (``node``) to the ``root`` of its connected component."""
    groups = connected_components(
        _find_links(_local_block_roles(assignments), ordered_sets, threshold).distinct()
    )
    probes = materialize(
        _cross_block_probes(assignments, ordered_sets, groups, threshold)
    )
    if probes.isEmpty():
        return groups
    cross_block_links = _find_links(
        _away_roles(assignments, probes, block_tokens), ordered_sets, threshold
    )
    return connected_components(
        cross_block_links.union(groups.select("root", "node")).distinct()
    )


def _count_partners(
    assignments: DataFrame,
    ordered_sets: DataFrame,
    threshold: Fraction,
    block_tokens: int,
) -> DataFrame:
    """Sum the ``copies`` of all other sets that match each set, without skipping any probes."""
    empty_groups = no_rows(assignments.sparkSession, "node long, root long")
    probes = materialize(
        _cross_block_probes(
            assignments, ordered_sets, empty_groups, threshold, spare_main=False
        )
    )
    local_roles = _assign_role(assignments, F.lit(-1), True, True)
    roles = local_roles.union(_away_roles(assignments, probes, block_tokens))

    def count_in_block(sets: pa.Table) -> pa.Table:
        match_counts = sum_match_weights(
            _to_block(sets), threshold, sets["copies"].to_numpy()
        )
        return pa.table({"set_id": sets["set_id"], "partners": match_counts}).filter(
            match_counts > 0
        )

    blocks = join_on(roles, ordered_sets, ["set_id"]).groupBy("block", "lane")
    partial_counts = blocks.applyInArrow(count_in_block, "set_id long, partners long")
    return partial_counts.groupBy("set_id").agg(F.sum("partners").alias("partners"))


def near_duplicate_groups(
    documents: DataFrame,
    length: int = 5,
    threshold: float = 0.8,
    block_tokens: int = 1 << 18,
    count_links: bool = False,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    A document's shingle set is the distinct n-grams of ``length`` words in its whole ``text``,
    split on ASCII whitespace with A to Z lowercased; a shorter text is one shingle. Two documents
    are linked if their Jaccard similarity is greater than or equal to ``threshold``.
    ``component_id`` is the lowest ``doc_id`` in the connected component. ``block_tokens`` bounds a
    task's memory and does not affect the result. ``count_links`` adds ``n_links``, the number of
    other rows linked to each row; its cost is quadratic in the number of distinct texts in a group.

    A null or blank text has an empty set and no links. Rows that share a ``doc_id`` are each
    compared on their own text. A row with a null ``doc_id`` is linked normally, but is ignored when
    choosing the component ID. Other columns are ignored, and empty input gives an empty result.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if length < 1 or not 0 < ratio <= 1:
        raise ValueError(
            "The length must be at least 1, and the threshold above 0 and at most 1."
        )
    texts = documents.select("doc_id", "text")
    with releasing_shuffles(documents.sparkSession):
        shingled = _shingle_documents(texts, length, 1 - ratio + _SCREEN_MARGIN)
        sampled_sets = materialize(
            shingled.withColumn("set_id", F.monotonically_increasing_id())
        )
        candidates = materialize(_select_candidates(sampled_sets, ratio))
        fingerprints = materialize(sampled_sets.select("doc_id", "size", "fingerprint"))
        drop_materialized(sampled_sets)
        full_sets = materialize(_build_full_sets(texts, candidates, length))
        ordered_sets = materialize(_order_tokens_by_frequency(full_sets, ratio))
        drop_materialized(full_sets)
        assignments = materialize(_assign_blocks(ordered_sets, block_tokens))
        roots = _find_components(
            assignments, ordered_sets, ratio, block_tokens
        ).withColumnRenamed("node", "set_id")
        match_counts = no_rows(documents.sparkSession, "set_id long, partners long")
        if count_links:
            weighted_sets = ordered_sets.join(
                candidates.select("set_id", "copies"), "set_id"
            )
            match_counts = materialize(
                _count_partners(assignments, weighted_sets, ratio, block_tokens)
            )
        drop_materialized(ordered_sets)

    with_roots = candidates.join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    min_doc_ids = with_roots.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    link_count = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
    components = (
        join_on(with_roots, min_doc_ids, ["root"])
        .join(match_counts, "set_id", "left")
        .select("fingerprint", "lowest", link_count.alias("links"))
    )
    groups = join_on(fingerprints, components, ["fingerprint"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("lowest", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, length: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each group, with all its columns.

    Blank texts are never treated as near duplicates. If several rows share a retained ``doc_id``,
    the one whose text sorts first is kept. A row with a null ``doc_id`` is kept only if its group
    has no other ID.
    """
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    duplicate_ids = materialize(
        near_duplicate_groups(documents, length, threshold)
        .groupBy("doc_id")
        .agg(F.max(is_canonical).alias("stays"), F.count("*").alias("rows"))
        .filter("NOT stays OR rows > 1")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    deduplicated = join_on(
        rows,
        broadcast_if_small(duplicate_ids, duplicate_ids.count()),
        ["doc_id"],
        "left_anti",
    )
    if not duplicate_ids.filter("stays").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("row.text")
        )
        repeated = join_on(rows, duplicate_ids.filter("stays"), ["doc_id"], "left_semi")
        deduplicated = deduplicated.union(
            repeated.withColumn("place", row_number).filter("place = 1").drop("place")
        )
    return deduplicated.select("row.*")
