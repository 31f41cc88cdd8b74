"""Test the ingest jobs on directories of synthetic report files, including failure recovery."""

import os
import re
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest
from pyarrow import fs

from tests.builders import (
    TODAY,
    Stopped,
    lot,
    lots_table,
    make_report_csv,
    inject_failure,
)
from tests.comparison import assert_rows
from yardbook.jobs.maintenance import refresh_weekly_totals
from yardbook.sources.editions import list_editions
from yardbook.sources.history import History
from yardbook.sources.sheets import read_sheets
from yardbook.streaming.reports import rejected_files, watch_reports

COW = "Cow,400+,5,300,1800"
BULL = "Bull,400+,1,280,2000"


@pytest.fixture
def site(tmp_path):
    names = ("landing", "archive", "history", "progress", "out")
    (tmp_path / "landing").mkdir()
    return SimpleNamespace(**{name: str(tmp_path / name) for name in names})


def write_landing_file(site, name, content, day=TODAY):
    path = os.path.join(site.landing, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content if isinstance(content, bytes) else content.encode())
    mtime = datetime(day.year, day.month, day.day, 23, tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def sold(lots_df):
    return lots_df.select("saleyard", "category", "head_count")


def test_weekly_totals_refresh_recovers_from_failure_and_is_idempotent(
    spark, site, monkeypatch
):
    monday = date(2025, 3, 31)
    existing_rows = [
        lot(report_date=monday, weight_range="400+"),
        lot(report_date=monday),
    ]
    History(spark, site.history).add(lots_table(spark, existing_rows))
    write_landing_file(
        site, "Alder_02-04-2025.csv", make_report_csv(COW, "Calf,0-200,2,500,NQ")
    )

    def expected_rows(heavy_status, light_status):
        return [
            (monday, "Alder", "200-280", 1, 10, 10_000, "unchanged"),
            (monday, "Alder", "400+", 2, 15, 19_000, heavy_status),
            (monday, "Alder", "0-200", 1, 2, 0, light_status),
        ]

    def refresh():
        return refresh_weekly_totals(spark, site.landing, site.history, site.out)

    inject_failure(monkeypatch, History, "add", after=True)
    with pytest.raises(Stopped):
        refresh()
    assert_rows(refresh(), expected_rows("updated", "inserted"))
    assert_rows(refresh(), expected_rows("unchanged", "unchanged"))


def test_weekly_totals_reflect_history_changes_from_other_jobs(spark, site):
    history = History(spark, site.history)

    def refresh():
        totals_df = refresh_weekly_totals(spark, site.landing, site.history, site.out)
        return totals_df.select("weight_range", "heads")

    assert_rows(refresh(), [])
    history.add(lots_table(spark, [lot()]))
    assert_rows(refresh(), [("200-280", 10)])
    history.replace_reports(lots_table(spark, [lot(weight_range="400+", head_count=3)]))
    assert_rows(refresh(), [("400+", 3)])


def test_watch_reports_handles_backfill_duplicate_file_names_and_replay(
    spark, site, monkeypatch
):
    def watch():
        landing_glob = f"{site.landing}/*"
        watch_reports(
            spark, landing_glob, site.history, site.progress, site.out
        ).awaitTermination()

    write_landing_file(site, "first/Alder_16-04-2025.csv", make_report_csv(COW))
    write_landing_file(site, "first/Alder_09-04-2025.csv", make_report_csv())
    inject_failure(monkeypatch, History, "add", after=True)
    with pytest.raises(Exception, match="Stopped"):
        watch()
    write_landing_file(
        site,
        "second/Alder_16-04-2025.csv",
        make_report_csv(COW, BULL),
        day=date(2024, 1, 1),
    )
    watch()
    history_df = History(spark, site.history).read()
    assert_rows(sold(history_df), [("Alder", "Cow", 5), ("Alder", "Bull", 1)])
    rejected_df = rejected_files(spark, f"{site.out}/rejected").read()
    assert_rows(rejected_df.select("reason"), [("no_rows",)])


def test_watch_reports_reprocesses_files_modified_in_place(spark, site):
    name = "Alder_16-04-2025.csv"
    history = History(spark, site.history)
    for content, expected_count in [
        ("Weekly sale", 0),
        (make_report_csv(COW), 1),
        (None, 1),
        (make_report_csv(COW, BULL), 2),
    ]:
        if content:
            write_landing_file(site, name, content)
        watch_reports(
            spark, site.landing, site.history, site.progress, site.out
        ).awaitTermination()
        assert history.read().count() == expected_count
    assert len(list_editions(spark, f"{site.out}/passes")) == 3
    assert_rows(rejected_files(spark, f"{site.out}/rejected").read(), [])
