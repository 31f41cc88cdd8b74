"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the
full output of the previous stage. All stages except the last preserve their input columns,
regardless of column names. Every stage accepts an empty DataFrame.

    spark-submit corpus_pipeline.py DATA_DIR OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.jaccard import drop_near_duplicates
from yardbook.llm.language import detect_language
from yardbook.llm.line_templates import drop_template_lines
from yardbook.llm.queries import (
    TOXICITY_THRESHOLD,
    train_language_filters,
    train_toxicity_tagger,
    pack_words,
    read_corpus_table,
)
from yardbook.llm.toxicity import toxicity
from yardbook.session import cluster_session
from yardbook.sources.editions import iter_committed_editions, publish, read_published
from yardbook.storage import (
    drop_materialized,
    materialize,
    qualify_path,
    read_text_file,
    releasing_shuffles,
    scratch_scope,
    write_note,
)

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half of their n-grams in one language.

    The language filters are trained on the ``lang`` column. Null texts and texts without letters
    are always dropped. If training yields no languages, all other documents are kept.
    """
    filters = train_language_filters(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        detect_language(F.col("text"), filters)["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a tagger trained on the ``labels`` table.

    Nothing is dropped if there are no training examples.
    """
    tagger = train_toxicity_tagger(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity(F.col("text"), tagger)["score"] < TOXICITY_THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates, update ``n_chars`` and drop blank documents."""
    cleaned_df = drop_template_lines(docs)
    return cleaned_df.filter(F.col("text").rlike(r"\S")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each near-duplicate group.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    """
    return drop_near_duplicates(docs, length=5, threshold=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into training sequences, returning one row per document chunk."""
    return pack_words(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch space."""
    docs = read_corpus_table(spark, sf_dir)
    materialized = []
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
            drop_materialized(*materialized)
            materialized = [docs]
    return docs


def prepare(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like ``run``, but publish the stage results to ``output_dir`` and return them by stage name.

    Offsets in the packing plan refer to the cleaned texts in the ``jaccard_join`` output.
    An interrupted run resumes from the first incomplete stage, so ``output_dir`` is tied to one
    corpus snapshot: a different ``data_dir`` is rejected, and modified input tables require a
    new ``output_dir``.
    """
    source = qualify_path(spark, data_dir)
    marker_path = f"{output_dir}/_SOURCE"
    recorded_source = read_text_file(spark, marker_path)
    if recorded_source is None:
        write_note(spark, marker_path, source)
    elif recorded_source != source:
        raise ValueError(
            f"{output_dir} holds the stages of another corpus, {recorded_source}."
        )

    docs = read_corpus_table(spark, data_dir)
    results = {}
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        if not any(iter_committed_editions(spark, stage_dir)):
            with scratch_scope(spark), releasing_shuffles(spark):
                publish(stage(spark, docs, data_dir), stage_dir)
        docs = results[name] = read_published(spark, stage_dir)
    return results


def main() -> None:
    """Prepare a corpus and print the output row count of each stage."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="the folder for the result of each stage")
    args = parser.parse_args()
    for name, df in prepare(cluster_session("corpus"), args.data_dir, args.out).items():
        print(f"{name}: {df.count():,} rows")


if __name__ == "__main__":
    main()
