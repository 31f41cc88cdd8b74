"""Predefined corpus queries over a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding) as Parquet tables. Classifiers train on a
deterministic split of the labels and flag the remaining documents as ``held_out``, so accuracy can
be evaluated from the query output.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm import bpe, licences
from yardbook.llm.expressions import word_count
from yardbook.llm.host_rules import apply_rules
from yardbook.llm.jaccard import near_duplicate_groups
from yardbook.llm.language import LanguageFilters, fit_filters, detect_language
from yardbook.llm.line_templates import drop_template_lines
from yardbook.llm.neighbour_graph import build_graph
from yardbook.llm.neighbour_search import nearest_neighbours
from yardbook.llm.packing import pack_sequences
from yardbook.llm.quality import fit_quality_model, quality
from yardbook.llm.toxicity import Tagger, fit_tagger, annotate_spans, toxicity
from yardbook.sources.tables import table_path

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out(folds: int = 5, fold: int = 0) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds == fold).alias("held_out")


def _training_labels(df: DataFrame, label_col: str, held_out: Column) -> DataFrame:
    return df.filter(~held_out).select("doc_id", F.col(label_col).alias("label"))


def train_language_filters(documents: DataFrame) -> LanguageFilters:
    """Fit language filters on the ``lang`` column of the training split."""
    return fit_filters(documents, _training_labels(documents, "lang", _is_held_out()))


def train_toxicity_tagger(documents: DataFrame, labels: DataFrame) -> Tagger:
    """Fit a tagger on the ``toxic`` labels of the training split."""
    return fit_tagger(
        annotate_spans(documents, _training_labels(labels, "toxic", _is_held_out()))
    )


def pack_words(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 tokens, counting a word as a token."""
    return pack_sequences(
        documents.select("doc_id", word_count(F.col("text")).alias("n_tokens"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_words(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the offsets of its toxic spans."""
    documents = read_corpus_table(spark, data_dir)
    tagger = train_toxicity_tagger(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    tagged = documents.select("doc_id", toxicity(F.col("text"), tagger).alias("found"))
    predicted = (
        (F.col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return tagged.select(
        "doc_id", _is_held_out(), "found.score", predicted, "found.spans"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding self, for each ``vec_id`` divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_graph(embeddings), embeddings.filter(F.col("vec_id") % 50 == 0)
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text.

    The rank file is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    vocabulary = bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    round_trip = bpe.round_trip(F.col("text"), vocabulary).alias("trip")
    encoded = read_corpus_table(spark, data_dir).select("doc_id", round_trip)
    return encoded.select(
        "doc_id",
        bpe.token_count(F.col("trip.ids")).alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, scored by the fraction of its n-grams in that language."""
    documents = read_corpus_table(spark, data_dir)
    prediction = detect_language(
        F.col("text"), train_language_filters(documents)
    ).alias("found")
    return documents.select("doc_id", prediction).select(
        "doc_id", _is_held_out(), F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate licence family names and identify licence notices in each document."""
    documents = read_corpus_table(spark, data_dir)
    scan = licences.scan(F.col("text"), licences.build_index(documents)).alias("scan")
    matches = F.col("scan.matches")
    name_matches = F.filter(matches, lambda match: match["is_name"])

    def format_labels(match_array: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(match_array["label"])), ",")

    return documents.select("doc_id", scan).select(
        "doc_id",
        "scan.n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["word"]).alias("first_word"),
        F.array_max(name_matches["word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        licences.confidence(matches).alias("score"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and document- and host-level filter results."""
    base_failed = F.arrays_overlap("failed_rules", F.lit(["short", "repetitive"]))
    return apply_rules(read_corpus_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_kept"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by a vote of its nearest labelled neighbours."""
    documents = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(folds=4, fold=2)
    train_labels = _training_labels(
        read_corpus_table(spark, data_dir, "labels"), "quality", held_out
    )
    score = quality(F.col("text"), fit_quality_model(documents, train_labels)).alias(
        "score"
    )
    scored = documents.select("doc_id", held_out, score)
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove recurring template lines from each document and count the lines dropped."""
    texts = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return drop_template_lines(texts, count_as="n_dropped_lines")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by word-trigram Jaccard similarity >= 0.9."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), length=3, threshold=0.9
    )
