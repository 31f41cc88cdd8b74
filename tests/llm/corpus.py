"""Builders for small test corpora. All text, including toxic and malformed text, is synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from tests.builders import arrow_table, table
from yardbook.llm.statements import load_sql

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
SYLLABLES = {
    "aa": "ba ke lo mi nu ra se ti vo wa",
    "bb": "schü ßen pfö cht äu zw ung eit",
    "cc": "жа по ли ст ов ен ка ду",
}
TOXIC_WORDS = ("zorgle", "blixnut", "quaffet")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "label",
        "held_out",
        "found",
        "row",
        "drop",
        "version",
        "id",
        "place",
        "count",
    ),
    *(
        "size",
        "tokens",
        "n_tokens",
        "n_words",
        "kept",
        "host",
        "component_id",
        "dotted.name",
    ),
)


def generate_text(seed: object, num_words: int = 80, lang: str = "aa") -> str:
    """Generate text in a synthetic language, deterministically for a given seed."""
    rng = Random(f"{seed}{lang}")
    syllables = SYLLABLES[lang].split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_near_duplicate(
    text: str, positions: Iterable[int], suffix: object = ""
) -> str:
    """Return a near-duplicate of ``text`` with the words at the given positions replaced."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{suffix}"
    return " ".join(words)


def add_toxic_words(text: str, seed: object = 0) -> str:
    rng, words = Random(str(seed)), text.split(" ")
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "TWO\nwords",
    "1234 5678 !!! ###",
    "́́",
    "nul\x00 inside, no\xa0break, next\x85line, İstanbul ǅ ΣΑΣ \N{COW}\N{COW} 牛の市場",
    "a a a a a a",
    "same line\nsame line\n\n\nsame line\r\nsame line\n",
    "cc by cc by mit license; GNU General\nPublic-License, apache licenses, écc by, cc",
    "by the MIT",
    "x" * 60_000,
    generate_text("long", 170_000) + " Apache License",
    generate_text("twin"),
    generate_text("twin"),
]


def documents_table(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def labels_table(
    spark: SparkSession, labels: Iterable, dtype: str = "int"
) -> DataFrame:
    return table(spark, f"doc_id bigint, label {dtype}", enumerate(labels))


def evaluate_on_texts(
    spark: SparkSession, texts: Iterable[str | None], expr: Column
) -> list:
    """Evaluate an expression over the ``text`` column and return the values in input order."""
    rows = documents_table(spark, texts).select("doc_id", expr).collect()
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def write_corpus(data_dir: Path, documents: list[tuple], labels: list[tuple]) -> str:
    """Write a corpus to ``data_dir``, adding all ``CONFLICTING_COLUMNS`` to the documents table."""
    arrow_docs = arrow_table(DOCUMENTS_SCHEMA, documents)
    for name in CONFLICTING_COLUMNS:
        arrow_docs = arrow_docs.append_column(
            name, pa.array(["other"] * len(arrow_docs), pa.string())
        )
    pq.write_table(arrow_docs, data_dir / "documents.parquet")
    pq.write_table(arrow_table(LABELS_SCHEMA, labels), data_dir / "labels.parquet")
    embeddings_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    pq.write_table(embeddings_schema.empty_table(), data_dir / "embeddings.parquet")
    return str(data_dir)


def run_reference_sql(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run the named reference query in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        result = connection.sql(load_sql(name))
        return result.columns, result.fetchall()
