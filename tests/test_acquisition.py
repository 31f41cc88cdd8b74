"""Tests for planning and recording downloads, using a hand-verified catalog and ledger."""

from datetime import date, timedelta

import pytest

from tests.builders import NOON, Stopped, inject_failure, table
from tests.comparison import assert_rows
from yardbook.jobs import acquisition
from yardbook.operators.attempts import (
    activity_spans,
    confirm_downloads,
    merge_sessions,
)
from yardbook.operators.catalog import screen_catalog
from yardbook.operators.ledger import carry_over_suspects
from yardbook.schema import ATTEMPTS, CATALOG, DELIVERIES, LEDGER
from yardbook.sources.editions import read_published
from yardbook.sources.ledger import Ledger

REPORT_LISTINGS = [
    ("Alder", "22/04/2025", "listed"),
    ("Alder ", "22/04/2025\xa0", "repeat"),
    ("Alder", "15/04/2025", "listed"),
    ("Alder", "(Blank)", "unreadable"),
    ("Alder", "2/1/2024", "listed"),
    ("Alder", "01/01/2024", "cutoff"),
    ("Alder", "29/04/2025", "cutoff"),
    ("Birch", " ", "empty"),
    ("Birch", "(Blank)", "blank_saleyard"),
    ("Birch", "17/04/2025", "blank_saleyard"),
    (None, "17/04/2025", "empty"),
    ("Long Flat", "22/04/2025", "listed"),
]
LATEST_REPORTS = ["Alder_22-04-2025.csv", "Long_Flat_22-04-2025.csv"]
LOG_CSV = "Saleyard,Report Date\nAlder,15/4/2025\nAlder,soon\nAlder ,15/04/2025\nCedar,08/04/2025\n"


@pytest.fixture
def catalog(spark, tmp_path):
    path = str(tmp_path / "catalog")
    table(
        spark, CATALOG, [(pos, *row[:2]) for pos, row in enumerate(REPORT_LISTINGS)]
    ).write.parquet(path)
    return path


@pytest.fixture
def log(tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(LOG_CSV)
    return str(path)


def collect_file_names(reports):
    return sorted(row.file_name for row in reports.collect())


def test_classifies_every_catalog_row(spark, catalog):
    verdicts = screen_catalog(spark.read.parquet(catalog)).select("pos", "verdict")
    assert_rows(verdicts, [(pos, row[2]) for pos, row in enumerate(REPORT_LISTINGS)])


def test_plan_compares_parsed_dates_not_raw_strings(spark, catalog, log, tmp_path):
    plan = acquisition.plan_downloads(spark, catalog, log, str(tmp_path / "out"))
    assert collect_file_names(plan) == ["Alder_02-01-2024.csv", *LATEST_REPORTS]


def test_plan_treats_missing_ledger_as_empty_and_applies_cutoff(
    spark, catalog, tmp_path
):
    missing_path = str(tmp_path / "none")
    output_dir = str(tmp_path / "out")
    plan = acquisition.plan_downloads(
        spark, catalog, missing_path, output_dir, cutoff=date(2025, 1, 1)
    )
    assert collect_file_names(plan) == ["Alder_15-04-2025.csv", *LATEST_REPORTS]


def test_import_accounts_for_every_log_row(spark, log, tmp_path):
    output_dir = str(tmp_path / "out")
    assert_rows(
        acquisition.import_ledger(spark, log, output_dir),
        [("Alder", date(2025, 4, 15), 1, 1, 2), ("Cedar", date(2025, 4, 8), 4, 2, 1)],
    )
    assert_rows(
        read_published(spark, f"{output_dir}/unusable_entries"), [(2, "Alder", "soon")]
    )


@pytest.fixture
def attempts(spark, tmp_path):
    rows = [
        (9, "Alder", "22/4/2025", 2, NOON, "saved"),
        (9, "Alder", "22/4/2025", 2, NOON, "saved"),
        (3, "Long Flat", "22/04/2025", 1, NOON, "timeout"),
        (5, "Unplanned", "22/04/2025", 1, NOON, "saved"),
    ]
    table(spark, ATTEMPTS, rows).write.parquet(str(tmp_path / "attempts"))
    return str(tmp_path / "attempts")


def test_record_downloads_assigns_sequence_numbers_and_is_idempotent(
    spark, attempts, tmp_path
):
    for is_new in (True, False):
        assert_rows(
            acquisition.record_downloads(spark, attempts, str(tmp_path / "ledger")),
            [
                (1, "Unplanned", "22/04/2025", is_new),
                (2, "Alder", "22/04/2025", is_new),
            ],
        )


def test_restarted_acquisition_leaves_only_failed_and_untried_downloads_pending(
    spark, catalog, log, attempts, tmp_path, monkeypatch
):
    ledger_path = str(tmp_path / "ledger")
    output_dir = str(tmp_path / "out")
    acquisition.start_ledger(spark, log, ledger_path)
    inject_failure(monkeypatch, Ledger, "record", after=True)
    with pytest.raises(Stopped):
        acquisition.run_acquisition(spark, catalog, ledger_path, attempts, output_dir)
    acquisition.start_ledger(spark, log, ledger_path)
    outcomes = acquisition.run_acquisition(
        spark, catalog, ledger_path, attempts, output_dir
    )
    assert_rows(
        Ledger(spark, ledger_path).read().filter("seq > 4"),
        [(5, "Alder", "22/04/2025")],
    )
    statuses = outcomes.select("saleyard", "status")
    assert_rows(statuses, [("Alder", "untried"), ("Long Flat", "failed")])
    pending = read_published(spark, f"{output_dir}/still_pending")
    assert_rows(
        acquisition.plan_downloads(spark, catalog, ledger_path, output_dir), pending
    )


def test_flags_carry_over_when_previous_entry_has_same_date_and_different_saleyard(
    spark, like_large_data
):
    rows = [
        (1, "Alder", "08/04/2025"),
        (70, "Birch", "8/4/2025"),
        (71, "Birch ", "08/04/2025"),
        (72, None, "08/04/2025"),
        (73, "Cedar", "08/04/2025"),
    ]
    flagged = carry_over_suspects(table(spark, LEDGER, rows))
    assert_rows(flagged, [(70, "Birch", date(2025, 4, 8), 1, "Alder")])


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def test_download_is_confirmed_by_first_delivery_within_thirty_seconds(spark):
    downloads = [
        (1, "a", at(29)),
        (2, "a", at(59)),
        (3, "a", at(28.999999)),
        (4, None, at(59)),
    ]
    deliveries = [
        (7, "a", at(28)),
        (9, "a", at(59)),
        (8, "a", at(59)),
        (1, "a", at(60)),
    ]
    confirmed = confirm_downloads(
        table(
            spark,
            "attempt_id bigint, file_name string, attempted_at timestamp",
            downloads,
        ),
        table(spark, DELIVERIES, deliveries),
    )
    matches = confirmed.select("attempt_id", "delivery_id")
    assert_rows(matches, [(1, 8), (2, 8), (3, None), (4, None)])


def test_session_ends_only_when_gap_exceeds_ten_minutes(spark):
    rows = [
        (i, "Alder", None, 1, at(s), "saved")
        for i, s in enumerate([1, 601, 1201.000001])
    ]
    assert_rows(
        merge_sessions(activity_spans(table(spark, ATTEMPTS, rows))),
        [
            ("Alder", at(1), at(601), 2, 2),
            ("Alder", at(1201.000001), at(1201.000001), 1, 1),
        ],
    )
