"""Tests for removing lines that match recurring templates. The log lines are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.builders import final_plan, table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents_table,
    make_near_duplicate,
    generate_text,
)
from yardbook.llm.line_templates import (
    TemplateConfig,
    drop_template_lines,
    recurring_templates,
)
from yardbook.operators import joins


def make_page_lines(doc_id):
    author = "ann" if doc_id < 6 else f"writer{chr(97 + doc_id)}"
    return [
        f"Posted by {author} in the garden section",
        generate_text(doc_id, 12),
        "",
        f"2024-03-{doc_id:02} job  #{doc_id} finished in {doc_id}ms",
        f"Posted by {generate_text(doc_id, 5)}",
        f"{doc_id} {doc_id}.5",
    ]


def test_generalises_variable_fields_but_not_prose_in_same_leaf(spark):
    documents = documents_table(
        spark, ("\n".join(make_page_lines(i)) for i in range(20))
    )
    assert_rows(
        recurring_templates(documents),
        [
            ("Posted by <*> in the garden section", 20, 20),
            ("<*> job <*> finished in <*>", 20, 20),
        ],
    )


@pytest.mark.parametrize("most_broadcast", [0, 1_000])
def test_keeps_recurring_lines_only_in_first_document(
    spark, like_large_data, monkeypatch, most_broadcast
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_ENTRIES", most_broadcast)
    pages = [make_page_lines(i) for i in range(20)]
    cleaned = drop_template_lines(
        documents_table(spark, map("\n".join, pages)), count_as="gone"
    )
    expected = [
        (i, "\n".join(lines[1:3] + lines[4:]), 2) for i, lines in enumerate(pages)
    ]
    assert_rows(cleaned, [(0, "\n".join(pages[0]), 0), *expected[1:]])
    assert ("Broadcast" in final_plan(cleaned)) == bool(most_broadcast)


def test_rare_variant_merges_into_template_sharing_half_its_tokens(spark):
    base_line = "All rights reserved by the owner"
    variants = ["All rights reserved by the author", "All rights waived by our owner"]
    unmatched = ["All rights waived for our owner", "Some rights reserved by the owner"]
    documents = documents_table(spark, [base_line] * 5 + variants + unmatched)
    assert_rows(recurring_templates(documents), [("All rights <*> by <*> <*>", 7, 7)])
    assert_rows(
        drop_template_lines(documents), enumerate([base_line, *[""] * 6, *unmatched])
    )


def test_near_duplicates_leave_one_complete_text_and_no_fragments(
    spark, like_large_data
):
    def make_variant(doc_id):
        return "\n".join(
            make_near_duplicate(generate_text(i, 40), [2 + doc_id + i], doc_id)
            for i in range(3)
        )

    texts = list(map(make_variant, range(30)))
    cleaned = drop_template_lines(documents_table(spark, texts).repartition(7))
    assert_rows(cleaned, enumerate([texts[0], *[""] * 29]))


def test_line_with_split_votes_keeps_separate_template(spark):
    line_counts = {
        "go to a b k l m n": 20,
        "go to p q c d r s": 40,
        "go to a b c d e f": 6,
    }
    documents = documents_table(
        spark, [line for line, count in line_counts.items() for _ in range(count)]
    )
    assert_rows(
        recurring_templates(documents),
        [(line, n, n) for line, n in line_counts.items()],
    )


def test_exact_duplicate_line_in_two_documents_counts_as_recurring(
    spark, like_large_data
):
    line_counts = {
        generate_text("long", 60): 2,
        "Read on": 2,
        "Founded in 1998": 3,
        generate_text("short", 8): 4,
    }
    documents = documents_table(
        spark, [line for line, count in line_counts.items() for _ in range(count)]
    )
    expected = [
        text
        for line, count in line_counts.items()
        for text in [line, *[""] * (count - 1)]
    ]
    assert_rows(drop_template_lines(documents), enumerate(expected))
    assert_rows(
        recurring_templates(documents),
        [(line, n, n) for line, n in line_counts.items()],
    )


def test_removes_duplicates_from_large_leaf_but_keeps_variants_in_few_documents(spark):
    posts = [f"Posted by {generate_text(i, 8)}" for i in range(6)]
    sales_text = "\n".join(f"Sold {i} steers today" for i in range(6))
    texts = [*posts, sales_text, "Sold 9 steers today"]
    cleaned = drop_template_lines(
        documents_table(spark, [*texts, posts[2], "Sold 3 steers today"])
    )
    assert_rows(cleaned, enumerate([*texts, "", ""]))


def test_lines_with_digit_in_every_token_require_exact_match(spark):
    # The URL, phone numbers and footer are synthetic.
    footer = ["https://example.org/page1", "02 5550 0100 7", "版权所有2024示例公司"]
    unique_lines = [f"02 5550 0100 1{i}" for i in range(6)]
    texts = ["\n".join([line, *footer]) for line in unique_lines]
    documents = documents_table(spark, [*texts, "12 34", "12 34"])
    assert_rows(
        drop_template_lines(documents),
        enumerate([texts[0], *unique_lines[1:], "12 34", ""]),
    )
    expected = [("12 34", 2, 2), *((line, 6, 6) for line in footer)]
    assert_rows(recurring_templates(documents), expected)


def test_recurrence_is_counted_by_distinct_document(spark):
    rows = [
        (1, "echo echo\n" * 9),
        *[(2, "twice only")] * 4,
        (3, "twice only"),
        (4, None),
    ]
    menu_rows = [(5, "Menu"), (5, "body\nMenu\r"), (None, " Menu\nMenu\n")]
    documents = table(spark, "doc_id bigint, text string", rows + menu_rows)
    cleaned = drop_template_lines(
        documents, TemplateConfig(min_documents=3), keep_first=False
    )
    assert_rows(cleaned, [*rows, (5, ""), (5, "body"), (None, "")])


def test_other_columns_pass_through(spark):
    documents = documents_table(spark, ["Menu"] * 5)
    documents = documents.select(
        "*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS)
    )
    cleaned = drop_template_lines(documents)
    assert cleaned.columns == documents.columns
    expected_texts = ["Menu", "", "", "", ""]
    assert sorted(cleaned.collect()) == [
        (doc_id, text, *["other"] * len(CONFLICTING_COLUMNS))
        for doc_id, text in enumerate(expected_texts)
    ]
