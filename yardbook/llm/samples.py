"""Bounded, deterministic samples of labelled documents for training classifiers.

``labels`` has the columns ``doc_id`` and ``label``; rows with a null in either are dropped.
Ids are sampled first and broadcast to avoid shuffling the corpus text. A sample has the columns
``draw`` (a deterministic pseudo-random sort key), ``label`` and a non-null ``text``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.llm.texts import sanitise_text
from yardbook.operators.ordered import number_rows
from yardbook.storage import materialize

MAX_LABELS = 1_024


def _add_sample_hash(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", "label").dropna()
    return valid_labels.withColumn("draw", F.xxhash64("doc_id", F.lit("sample")))


def _join_texts(documents: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(sanitise_text(F.min("text")).alias("text"))
    )


def sample_overall(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` labelled documents uniformly, without stratifying by label."""
    return _join_texts(
        documents,
        _add_sample_hash(labels).distinct().orderBy("draw", "label").limit(limit),
    )


def sample_per_label(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Take a stratified sample of up to ``limit`` documents per label.

    Raises ``ValueError`` if there are more than ``MAX_LABELS`` distinct labels.
    """
    hashed = _add_sample_hash(labels).distinct()
    label_counts = materialize(hashed.groupBy("label").count())
    if label_counts.count() > MAX_LABELS:
        raise ValueError(f"Cannot learn more than {MAX_LABELS} distinct labels.")
    # Only the lowest hashes can be sampled, so pre-filter to avoid a full sort of large classes.
    below_cutoff = F.col("draw") / 2.0**64 + 0.5 <= (2 * limit + 100) / F.col("count")
    candidates = materialize(
        hashed.join(F.broadcast(label_counts), "label").filter(below_cutoff)
    )
    ranked = number_rows(candidates, "place", ["draw"], within=["label"])
    return _join_texts(
        documents, ranked.filter(F.col("place") <= limit).select(hashed.columns)
    )


def collect_texts(sample: DataFrame, max_characters: int) -> list[str]:
    """Collect distinct texts in ``draw`` order, up to ``max_characters`` in total.

    Texts that exceed the remaining budget are skipped, not truncated.
    """
    text_lengths = sample.groupBy(F.xxhash64("text")).agg(
        F.min("draw"), F.max(F.length("text"))
    )
    selected_keys = []
    remaining_chars = max_characters
    for sample_hash, length in sorted(row[1:] for row in text_lengths.collect()):
        if length <= remaining_chars:
            selected_keys.append((sample_hash,))
            remaining_chars -= length
    keys_df = F.broadcast(
        sample.sparkSession.createDataFrame(selected_keys, "draw long")
    )
    texts = sample.join(keys_df, "draw").select("draw", "text")
    return [text for _, text in sorted(texts.collect())]
