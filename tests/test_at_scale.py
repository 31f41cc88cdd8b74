"""Tests for the query plans and operators that handle large, skewed data."""

import re
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import NOON, TODAY, final_plan, lot, lots_table, table
from tests.comparison import assert_matches_sql, assert_rows
from yardbook.operators import export_sizes, requests, spread
from yardbook.operators.graph import connected_components
from yardbook.operators.joins import join_on, sharded_join
from yardbook.operators.lots import priced_lots
from yardbook.operators.ordered import number_rows, running_total, with_previous
from yardbook.operators.provenance import export_rows
from yardbook.operators.selection import Selection
from yardbook.plans.registry import discover_queries
from yardbook.plans.statements import load_statement
from yardbook.schema import REQUESTS
from yardbook.sources.history import History
from yardbook.sources.tables import read_table

QUERIES = discover_queries()


@pytest.mark.parametrize("within", [[], ["team"]])
def test_ordered_operators_match_in_memory_sort(spark, like_large_data, within):
    rng = Random(3)
    teams = ["big"] * 5 + ["a", "z", None]
    rows = [(rng.choice(teams), key) for key in rng.sample(range(-900, 900), 200)]
    groups = {}
    for team, key in sorted(rows, key=lambda row: row[1]):
        groups.setdefault(team if within else "all", []).append(key)
    df = table(spark, "team string, key bigint", rows)

    def build_expected(value_fn):
        return [pair for keys in groups.values() for pair in zip(keys, value_fn(keys))]

    numbered = number_rows(df, "n", ["key"], within).select("key", "n")
    assert_rows(numbered, build_expected(lambda keys: range(1, len(keys) + 1)))
    summed = running_total(df, "so_far", "key", ["key"], within).select("key", "so_far")
    assert_rows(summed, build_expected(accumulate))
    lagged = with_previous(df, ["key"], ["key"], within)
    lagged = lagged.selectExpr("key", "previous.key AS last")
    assert_rows(lagged, build_expected(lambda keys: [None, *keys]))


def test_skew_join_splits_hot_key_when_joining_rows_to_their_aggregate(
    spark, like_large_data, settings
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 997)
    df = spark.range(0, 90_000, numPartitions=8).withColumn("key", skewed_key)
    joined = join_on(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in final_plan(joined)
    assert joined.count() == 90_000


def test_sharded_join_matches_plain_join_and_distributes_hot_key(
    spark, like_large_data
):
    probes = spark.range(400).selectExpr("id AS asker", "if(id < 390, NULL, id) AS key")
    facts = spark.range(380, 395).selectExpr(
        "id AS fact", "if(id < 390, NULL, id) AS key"
    )
    joined = sharded_join(probes, facts, ["key"], "asker", askers_per_shard=8)
    assert_rows(joined, join_on(facts, probes, ["key"]))
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_connected_components_handles_long_randomly_ordered_chain(spark):
    chain = Random(5).sample(range(1, 201), 200)
    edges = [sorted(pair) for pair in zip(chain, chain[1:])] + [(500, 502), (501, 502)]
    roots = connected_components(table(spark, "low bigint, high bigint", edges))
    assert_rows(roots, [(node, 1) for node in range(2, 201)] + [(501, 500), (502, 500)])


@pytest.mark.parametrize(
    ("operator", "name"),
    [
        (spread.weighted_quartiles, "weighted_price_quartiles"),
        (spread.price_outliers, "price_outliers"),
    ],
)
def test_quantiles_are_exact_when_groups_span_partitions(
    spark, awkward_tables, like_large_data, operator, name
):
    priced = priced_lots(read_table(spark, awkward_tables, "lots"))
    assert_matches_sql(operator(priced), load_statement(name), awkward_tables)


def test_quartiles_are_exact_for_narrow_and_wide_price_ranges(spark, like_large_data):
    rng = Random(5)
    prices = {
        "Close": [400 + rng.random() / 10 for _ in range(200)],
        "Far": [10.0 ** rng.randint(-300, 300) for _ in range(200)],
        "Alone": [400.0],
    }
    sales = [
        (category, price, rng.randint(1, 9))
        for category in prices
        for price in prices[category]
    ]
    rows = [
        lot(category=category, avg_lwt_ckg=price, head_count=head_count)
        for category, price, head_count in sales
    ]
    results = spread.weighted_quartiles(priced_lots(lots_table(spark, rows))).collect()
    assert len(results) == len(prices)
    for row in results:
        category_sales = [
            (price, head_count)
            for category, price, head_count in sales
            if category == row.category
        ]
        expanded_prices = sorted(
            price for price, head_count in category_sales for _ in range(head_count)
        )
        expected = [
            expanded_prices[(len(expanded_prices) * quartile - 1) // 4]
            for quartile in (1, 2, 3)
        ]
        assert [row.q1_ckg, row.median_ckg, row.q3_ckg] == expected


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("request_")]
)
def test_request_queries_match_sql_when_pre_aggregated(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(requests, "BUSY_REQUESTS", 0)
    assert_matches_sql(
        QUERIES[name](spark, awkward_tables), load_statement(name), awkward_tables
    )


def test_summary_prunes_columns_and_pushes_down_date_filter(spark, sample_tables):
    plan = final_plan(QUERIES["weight_band_summary"](spark, sample_tables))
    assert "GreaterThanOrEqual(report_date,2024-10-19)" in plan
    assert re.findall(r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]) == [
        "report_date",
        "weight_range",
        "head_count",
        "avg_lwt_ckg",
        "avg_price_head",
    ]


def test_saleyard_filter_is_pushed_down(spark, sample_tables, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = final_plan(QUERIES["favourite_focus_trends"](spark, sample_tables))
    assert "StringContains(saleyard,Tolvenna)" in plan


def test_export_pushes_down_filters_with_many_saleyards(spark, sample_tables, settings):
    settings({"spark.sql.maxMetadataStringLength": 100_000})
    selection = Selection(TODAY, 30, [*(f"Yard {i}" for i in range(300)), "Tolvenna"])
    plan = final_plan(export_rows(read_table(spark, sample_tables, "lots"), selection))
    assert (
        "StringContains(saleyard,Tolvenna)" in plan
        and "GreaterThanOrEqual(report_date" in plan
    )


def test_repeating_filters_across_windows_adds_no_intermediate_join_rows(
    spark, sample_tables, monkeypatch
):
    lots = read_table(spark, sample_tables, "lots")
    join_outputs = []

    def make_spy(join_fn):
        def spy(*args):
            join_outputs.append(join_fn(*args))
            return join_outputs[-1]

        return spy

    for name in ("join_on", "sharded_join", "partial_answers"):
        monkeypatch.setattr(export_sizes, name, make_spy(getattr(export_sizes, name)))

    def count_join_rows(windows):
        filter_sets = [(None, None), (None, ["Cow"]), (["Tolvenna"], ["Steer", "Cow"])]
        request_params = [
            (NOON, window, *filters) for window in windows for filters in filter_sets
        ]
        join_outputs.clear()
        rows = (
            (request_id, None, *params)
            for request_id, params in enumerate(request_params)
        )
        export_sizes.request_export_sizes(lots, table(spark, REQUESTS, rows))
        return [df.count() for df in join_outputs]

    *intermediate_counts, result_count = count_join_rows(range(180, 0, -10))
    assert count_join_rows([180]) == [*intermediate_counts, 3] and result_count == 54


def test_large_report_write_is_distributed_across_tasks(
    spark, like_large_data, tmp_path
):
    head_counts = F.explode(F.sequence(F.lit(1), F.lit(4000)).cast("array<double>"))
    history = History(spark, str(tmp_path))
    history.add(lots_table(spark, [lot()]).withColumn("head_count", head_counts))
    rows_per_file = [
        row["count"]
        for row in history.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 4000
    assert max(rows_per_file) < 2000


@pytest.mark.parametrize(
    "name", ["extract_lots", "arrival_lateness", "unreadable_measures"]
)
def test_file_is_split_into_lines_only_once(spark, sample_tables, name):
    plan = final_plan(QUERIES[name](spark, sample_tables))
    assert plan.count("transform(split(") == 1


def test_extraction_uses_no_shuffle_or_python_udf(spark, sample_tables):
    plan = final_plan(QUERIES["extract_lots"](spark, sample_tables))
    assert not re.search("Exchange|Python", plan)


def test_top_saleyards_applies_group_limit_before_shuffle(spark, sample_tables):
    plan = final_plan(QUERIES["top_saleyards"](spark, sample_tables))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
