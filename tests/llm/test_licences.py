"""Tests for detecting licence names and notices."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows
from tests.llm.corpus import documents_table, evaluate_on_texts, run_reference_sql
from yardbook.llm import licences, queries
from yardbook.llm.licence_templates import Template

LICENCE_GRANT = (
    "# Redistribution and use in source and binary forms, with or without\n"
    "# modification, are permitted provided that the following conditions are met:"
)


def scan_licences(spark, texts, *templates):
    index = licences.build_index(documents_table(spark, texts), *templates)
    return evaluate_on_texts(
        spark, texts, licences.scan(F.col("text"), index)["matches"]
    )


@pytest.mark.parametrize("corpus", ["sample_tables", "odd_corpus"])
def test_licence_names_match_reference_sql(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    columns, expected = run_reference_sql("licence_names", data_dir)
    assert_rows(queries.document_licences(spark, data_dir).select(columns), expected)


def test_notice_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    cases = {
        LICENCE_GRANT: ["bsd"],
        LICENCE_GRANT.replace("with or", "whether with or").replace("following ", ""): [
            "bsd"
        ],
        LICENCE_GRANT.replace("are permitted", "are not permitted"): [],
        " ".join(sorted(LICENCE_GRANT.split())): [],
        "source and binary forms a b c d are permitted": [],
        "Licensed under the GNU General Public License, version 2.": ["gpl", "gpl-2.0"],
        "Licensed under the GNU Lesser General Public License, version 3.": [
            "lgpl-3.0"
        ],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa-4.0"],
        "All rights": [],
        "reserved": [],
    }
    results = scan_licences(spark, list(cases))
    assert [[match.label for match in matches] for matches in results] == list(
        cases.values()
    )
    assert results[0][0].coverage == 1 > results[1][0].coverage


def test_custom_templates_are_anchored_at_rarest_word(spark):
    texts = ["the common good", "é, the Common Heron terms", "the common terms"]
    templates = [Template("heron", "common heron terms")]
    (entry,) = licences.build_index(documents_table(spark, texts), templates).entries
    assert entry.anchors == (1,)
    assert scan_licences(spark, texts, templates) == [
        [],
        [("heron", True, 2, 7, 25, 1.0)],
        [],
    ]


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        licences.build_index(
            documents_table(spark, []), [Template("x", "some terms", ("other",))]
        )
