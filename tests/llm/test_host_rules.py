"""Tests for quality rules and host-level filtering. All hostnames are fictional."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import final_plan, table
from tests.comparison import assert_rows
from tests.llm.corpus import documents_table, generate_text, run_reference_sql
from yardbook.llm import queries
from yardbook.llm.host_rules import apply_rules, fit_beta_prior, text_measures

PAGES_SCHEMA = "doc_id bigint, text string, source string"
HOSTS_SCHEMA = "host_documents bigint, host_failures bigint"


@pytest.mark.parametrize("corpus", ["sample_tables", "odd_corpus"])
def test_text_measures_match_reference_sql(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    columns, expected = run_reference_sql("text_measures", data_dir)
    result_df = queries.rule_verdicts(spark, data_dir)
    assert_rows(result_df.select(columns), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_each_rule_enforces_its_threshold(spark):
    repeated_phrase = "a b c d e " * 2
    cases = {
        generate_text(0, 10): "",
        generate_text(0, 9): "short",
        repeated_phrase + generate_text(0, 40): "",
        repeated_phrase + generate_text(0, 39): "repetitive",
        generate_text(0, 12) + "###": "",
        generate_text(0, 12) + "####": "symbols",
        generate_text(0, 40) + "\nno" * 4: "dup_lines",
        " ".join("abcdefghijk"): "word_length",
    }
    result_df = apply_rules(table(spark, PAGES_SCHEMA, enumerate(cases)))
    actual_df = result_df.select(
        "doc_id", F.array_join("failed_rules", ",").alias("rules"), "kept"
    )
    assert_rows(
        actual_df,
        [(doc_id, rules, not rules) for doc_id, rules in enumerate(cases.values())],
    )


def test_drops_passing_pages_from_low_quality_hosts_unless_sample_is_small(
    spark, like_large_data
):
    hosts = {f"fine{i}.example": (18, 2) for i in range(30)}
    hosts |= {"https://WWW.junk.example/a?b": (1, 20), "junk.example": (1, 20)}
    hosts |= {"small.example": (1, 2), None: (1, 30)}
    rows = [
        (None, text, host)
        for host, (num_passing, num_failing) in hosts.items()
        for text in [generate_text(0)] * num_passing + ["bad"] * num_failing
    ]
    passing_df = apply_rules(table(spark, PAGES_SCHEMA, rows)).filter(
        F.size("failed_rules") == 0
    )
    assert_rows(passing_df.filter("NOT kept").select("host"), [("junk.example",)] * 2)


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = table(spark, HOSTS_SCHEMA, zip(doc_counts.tolist(), failures.tolist()))
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)
    assert fit_beta_prior(table(spark, HOSTS_SCHEMA, [(10, 1)] * 5)) == pytest.approx(
        (100, 900)
    )
    assert fit_beta_prior(table(spark, HOSTS_SCHEMA, [])) == (0, 2)


def test_text_measures_use_no_shuffle_or_python_udf(spark):
    plan = final_plan(
        documents_table(spark, ["a"]).select(text_measures(F.col("text")))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
