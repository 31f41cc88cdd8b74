"""Tests for report file extraction. The files are synthetic and most are deliberately malformed."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import SHORT_HEADER, deliveries_table, make_report_csv
from tests.comparison import assert_rows
from yardbook.operators.extract import (
    extract_lots,
    parse_deliveries,
    report_file_name,
    triage,
)
from yardbook.operators.report_checks import irregular_lines, redelivery_changes
from yardbook.schema import HEADINGS, LINE_COLUMNS, LOT_COLUMNS, MEASURES, STOCK_LABELS

NAME = "Long_Flat_09-04-2025.csv"
DAY = date(2025, 4, 9)
FULL_REPORT = """Prime cattle report
Saleyard,Somewhere Else

Category,Weight Range,Sale Prefix,Score,Head Count,Head Change,Min Lwt c/kg,Max Lwt c/kg,\
Avg Lwt c/kg,Avg Lwt Change,Min $/Head,Max $/Head,Avg $/Head
Steer,200-280,Feeder,C,10,2,380,420,400,5,950,1050,1000
Steer,200-280,Restocker,C,30,NQ,480,520,500,NQ,1300,1500,1400,extra
Cow,400+,Processor
Cow,400+,Processor,D,5,-1,280,320,300,0,900,"1,900",1800

Bull,400+,Processor,C,3,0,280,320,300,0,2000,2400,2200
"""


def test_reads_only_first_table_and_takes_saleyard_and_date_from_file_name(spark):
    lots = extract_lots(deliveries_table(spark, (NAME, FULL_REPORT)))
    assert_rows(lots.select("saleyard", "report_date").distinct(), [("Long Flat", DAY)])
    assert_rows(
        lots.select("line_no", *LINE_COLUMNS),
        [
            (5, "Steer", "200-280", "Feeder", 10, 2, 380, 420, 400, 5, 950, 1050, 1000),
            (
                6,
                "Steer",
                "200-280",
                "Restocker",
                30,
                None,
                480,
                520,
                500,
                None,
                1300,
                1500,
                1400,
            ),
            (8, "Cow", "400+", "Processor", 5, -1, 280, 320, 300, 0, 900, None, None),
        ],
    )


def test_irregular_lines_flags_dropped_and_misparsed_lines(spark):
    files = deliveries_table(
        spark, (NAME, FULL_REPORT), (NAME, make_report_csv(SHORT_HEADER, ",,,,"))
    )
    assert_rows(
        irregular_lines(files).drop("line_text"),
        [
            (1, 6, "surplus_fields"),
            (1, 7, "short"),
            (1, 8, "quoted"),
            (1, 10, "after_table"),
            (2, 4, "repeated_header"),
            (2, 5, "only_commas"),
        ],
    )


def test_columns_map_to_first_exact_header_match(spark):
    header = "\N{ZERO WIDTH NO-BREAK SPACE}Category, Avg $/Head,Head Count,Head Count"
    content = f"{header}\rCow ,1500,4,9"
    lots = extract_lots(deliveries_table(spark, (NAME, content)))
    assert_rows(
        lots.select("category", "avg_price_head", "head_count"), [("Cow ", None, 4)]
    )


def test_each_file_gets_first_matching_status(spark):
    valid_csv = make_report_csv("Cow,400+,5,300,1800", "Cow")
    cases = [
        (NAME, valid_csv, "accepted", "Long Flat", 1),
        ("Long_Flat_09-04-2025.xlsx", valid_csv, "ignored", None, 0),
        ("combined_09-04-2025.csv", valid_csv, "ignored", None, 0),
        ("_09-04-2025.csv", valid_csv, "short_name", None, 0),
        ("Long_Flat_31-02-2025.csv", valid_csv, "bad_date", None, 0),
        (NAME, "", "no_header", "Long Flat", 0),
        (NAME, make_report_csv("Cow"), "no_rows", "Long Flat", 0),
    ]
    files = deliveries_table(spark, *(case[:2] for case in cases))
    assert_rows(
        triage(files).select("status", "saleyard", "row_count"), [c[2:] for c in cases]
    )
    assert_rows(
        parse_deliveries(files).select("status"), [(case[2],) for case in cases]
    )


def test_report_file_name_round_trips(spark):
    files = deliveries_table(spark, ("", make_report_csv("Cow,,,,"))).withColumn(
        "file_name", report_file_name(F.lit("St Anne's + Vallée"), F.lit(DAY))
    )
    assert_rows(
        triage(files).select("saleyard", "report_date"), [("St Anne's + Vallée", DAY)]
    )


LINES = st.fixed_dictionaries(
    {name: st.none() | st.text("aé/+-", min_size=1) for name in STOCK_LABELS}
    | {
        name: st.none() | st.floats(allow_nan=False, allow_infinity=False)
        for name in MEASURES
    }
)


@settings(max_examples=5, deadline=None, database=None)
@given(
    lines=st.lists(LINES, min_size=3, max_size=12),
    order=st.permutations(LINE_COLUMNS[1:]),
    ending=st.sampled_from(["\n", "\r\n", "\r"]),
)
def test_lots_round_trip_with_any_column_order_and_line_ending(
    spark, lines, order, ending
):
    columns = ["category", *order]
    rows = [HEADINGS, *lines]
    text = ending.join(
        ",".join("" if r[c] is None else str(r[c]) for c in columns) for r in rows
    )
    lots = extract_lots(deliveries_table(spark, (NAME, text))).select(*LOT_COLUMNS)
    expected = [
        ("Long Flat", DAY, *(line[name] for name in LINE_COLUMNS)) for line in lines
    ]
    assert_rows(lots, expected)


def test_large_report_is_not_truncated(spark):
    content = "note\n" * 20_000 + make_report_csv(
        *(f"Cow,400+,{heads},300,1800" for heads in range(50_000))
    )
    lots = extract_lots(deliveries_table(spark, (NAME, content)))
    assert_rows(
        lots.agg(F.count("*"), F.sum("head_count")), [(50_000, sum(range(50_000)))]
    )


def test_redelivery_detects_corrections_and_ignores_order_duplicates_and_formatting(
    spark,
):
    cow = "Cow,,5,300,NQ"
    bull = "Bull,400+,1,280,2000"
    files = deliveries_table(
        spark,
        (NAME, make_report_csv(cow, bull)),
        ("Long Flat 09-04-2025.csv", make_report_csv(bull, bull, "Cow,,5.0,3e2,")),
        (NAME, "nothing usable"),
        (NAME, make_report_csv(cow, "Bull,400+,2,280,2000")),
    )
    assert_rows(
        redelivery_changes(extract_lots(files)),
        [(2, 1, "Long Flat", DAY, 0, 0, 2), (4, 2, "Long Flat", DAY, 1, 1, 1)],
    )
