"""Test that streaming results are independent of batch boundaries, arrival order and restarts.

Each stream receives its rows in worst-case order and fails after writing its second micro-batch,
but before Spark commits that batch to the checkpoint.
"""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NOON,
    TODAY,
    arrow_table,
    lot,
    make_report_csv,
    inject_failure,
    table,
)
from tests.comparison import assert_rows
from yardbook.schema import ATTEMPTS, DELIVERIES, LEDGER, LOTS, favourites_schema
from yardbook.sources.ledger import Ledger
from yardbook.sources.stored import KeyedTable, StoredTable
from yardbook.streaming import downloads, prices, reports
from yardbook.streaming.batches import start_foreach_batch, replay
from yardbook.streaming.follow import follow

LAST_YEAR = date(2024, 1, 3)


def at(seconds):
    return NOON + timedelta(seconds=seconds)


class FileStreamSource:
    """A streaming source directory that tests populate one batch at a time."""

    def __init__(self, spark, folder, schema, batches):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.batches = batches
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def deliver(self, batch_index):
        temp_file = self.folder / f".{batch_index}.parquet"
        pq.write_table(arrow_table(self.schema, self.batches[batch_index]), temp_file)
        temp_file.rename(self.folder / f"{batch_index}.parquet")


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a job on three batches, restarting it for each, and return its output table path."""

    def run_job(job, *inputs, sink=KeyedTable):
        sources = [
            FileStreamSource(spark, tmp_path / f"in{n}", *spec)
            for n, spec in enumerate(inputs)
        ]
        paths = str(tmp_path / "table"), str(tmp_path / "progress")
        inject_failure(monkeypatch, sink, "write", call=2, after=True)
        for batch_index in range(3):
            for source in sources:
                source.deliver(batch_index)
            query = job(*(source.stream for source in sources), *paths)
            if batch_index == 1:
                with pytest.raises(Exception, match="Stopped"):
                    query.awaitTermination()
            else:
                query.awaitTermination()
        return paths[0]

    return run_job


def test_weekly_trend_includes_backfill_and_drops_groups_with_zero_net_heads(
    spark, run
):
    batches = [
        [lot(), lot(category="Cow")],
        [lot(avg_price_head=2000), lot(category="Cow", head_count=-10)],
        [lot(avg_price_head=None), lot(report_date=LAST_YEAR)],
    ]
    assert_rows(
        prices.read_weekly_trend(spark, run(prices.keep_weekly_trend, (LOTS, batches))),
        [
            (date(2025, 4, 14), "Steer", "200-280", 30, 250, 4, 1000),
            (date(2024, 1, 1), "Steer", "200-280", 10, 250, 4, 1000),
        ],
    )


def test_latest_quote_aggregates_same_day_across_batches_and_ignores_backfill(
    spark, run
):
    batches = [
        [lot(), lot(saleyard="Birch", report_date=LAST_YEAR)],
        [
            lot(saleyard="Alder ", head_count=30, avg_lwt_ckg=500),
            lot(saleyard="Birch", head_count=1),
        ],
        [lot(report_date=LAST_YEAR, avg_lwt_ckg=100)],
    ]
    assert_rows(
        prices.read_latest_quotes(
            spark, run(prices.keep_latest_quotes, (LOTS, batches))
        ),
        [
            ("Alder", "Steer", "200-280", TODAY, 40, 475),
            ("Birch", "Steer", "200-280", TODAY, 1, 400),
        ],
    )


FILES = [
    [(1, "Alder_16-04-2025.csv", at(5), make_report_csv("Cow,,1,300,900"))],
    [
        (
            2,
            "Alder_16-04-2025.csv",
            at(5),
            make_report_csv("Cow,,2,300,1200", "Cow,,2,300,1200"),
        )
    ],
    [
        (3, "Alder_16-04-2025.csv", at(0), make_report_csv("Cow,,3,300,1500")),
        (4, "Alder_16-04-2025.csv", at(9), make_report_csv()),
        (5, "Alder_03-01-2024.csv", at(1), make_report_csv(",,,,")),
    ],
]


def test_report_summary_uses_latest_delivery(spark, run):
    table_path = run(reports.keep_report_summaries, (DELIVERIES, FILES))
    assert_rows(
        reports.read_report_summaries(spark, table_path),
        [
            ("Alder", TODAY, 2, 2, 4, 400, 3, 1200),
            ("Alder", LAST_YEAR, 5, 1, 0, 0, 0, 0),
        ],
    )


def test_favourite_updates_deduplicate_redelivered_reports(spark, run):
    rows = [(1, "u1", "Alder", "Alder"), (2, "u2", "Birch")]
    favourites_df = table(spark, favourites_schema(), rows)

    def job(deliveries_df, *places):
        return reports.keep_favourite_updates(deliveries_df, favourites_df, *places)

    updates_df = reports.read_favourite_updates(spark, run(job, (DELIVERIES, FILES)))
    assert_rows(updates_df, [("u1", "Alder", 2, TODAY, at(5))])


def attempt(attempt_id, seconds=0, saleyard="Alder", outcome="saved", file_name=None):
    return (attempt_id, saleyard, "16/4/2025", 1, at(seconds), outcome, file_name)


def test_ledger_records_each_report_once(spark, run, tmp_path):
    Ledger(spark, str(tmp_path / "table")).write(
        table(spark, LEDGER, [(7, "Alder", "16/04/2025")])
    )
    batches = [
        [attempt(1), attempt(2, saleyard="Birch", outcome="timeout")],
        [attempt(3, saleyard="Birch")],
        [attempt(4, saleyard=" Birch"), attempt(0, saleyard="Cedar")],
    ]
    ledger = Ledger(spark, run(downloads.keep_ledger, (ATTEMPTS, batches), sink=Ledger))
    assert_rows(
        ledger.read().select("seq", "saleyard"),
        [(7, "Alder"), (8, "Birch"), (9, "Cedar")],
    )


def test_confirmations_handle_late_deliveries_and_late_attempts(spark, run):
    attempts = [
        [attempt(1, 0, file_name="a"), attempt(2, 900, file_name="lost")],
        [attempt(1, 0, file_name="a")],
        [
            attempt(3, -500, file_name="b"),
            attempt(4, -500),
            attempt(5, outcome="error"),
        ],
    ]
    deliveries = [
        [(1, "a", at(30), ""), (2, "b", at(-470), "")],
        [],
        [(3, "a", at(29), "")],
    ]
    table_path = run(
        downloads.keep_confirmations, (ATTEMPTS, attempts), (DELIVERIES, deliveries)
    )
    actual_df = downloads.read_confirmations(spark, table_path).select(
        "attempt_id", "delivery_id"
    )
    assert_rows(actual_df, [(1, 3), (2, None), (3, 2), (4, None)])


def test_late_attempt_merges_two_sessions(spark, run):
    batches = [
        [attempt(1, 0), attempt(2, 5000)],
        [attempt(3, 1200, outcome=None), attempt(1, 0)],
        [attempt(4, 600), attempt(3, 1200, outcome=None)],
    ]
    assert_rows(
        downloads.read_sessions(
            spark, run(downloads.keep_sessions, (ATTEMPTS, batches))
        ),
        [("Alder", at(0), at(1200), 3, 2), ("Alder", at(5000), at(5000), 1, 1)],
    )


def test_session_spans_midnight_and_week_partitions(spark, run):
    midnight = 12 * 3600
    batches = [[attempt(offset, midnight + offset)] for offset in (-500, 700, 100)]
    assert_rows(
        downloads.read_sessions(
            spark, run(downloads.keep_sessions, (ATTEMPTS, batches))
        ),
        [("Alder", at(midnight - 500), at(midnight + 700), 3, 3)],
    )


def test_table_rejects_stream_with_different_checkpoint_location(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", LOTS, [[lot()], [lot()]])
    table_path = str(tmp_path / "board")
    source.deliver(0)
    prices.keep_latest_quotes(
        source.stream, table_path, str(tmp_path / "first")
    ).awaitTermination()
    source.deliver(1)
    with pytest.raises(Exception, match="another progress folder"):
        prices.keep_latest_quotes(
            source.stream, table_path, str(tmp_path / "second")
        ).awaitTermination()
    prices.keep_latest_quotes(
        source.stream, table_path, str(tmp_path / "first")
    ).awaitTermination()
    assert_rows(prices.read_latest_quotes(spark, table_path).select("heads"), [(20,)])


def monthly_attempt(month):
    return (
        month,
        "Alder",
        f"1/{month}/2025",
        1,
        NOON.replace(month=month),
        "saved",
        "a",
    )


def monthly_file(month):
    return (
        month,
        f"Alder_01-{month:02}-2025.csv",
        NOON,
        make_report_csv("Cow,,1,300,900"),
    )


def keep_own_confirmations(attempts, *places):
    deliveries_df = attempts.selectExpr(
        "file_name", "attempted_at landed_at", "attempt_id delivery_id"
    )
    return downloads.keep_confirmations(attempts, deliveries_df, *places)


@pytest.mark.parametrize(
    ("job", "schema", "row"),
    [
        (downloads.keep_sessions, ATTEMPTS, monthly_attempt),
        (downloads.keep_ledger, ATTEMPTS, monthly_attempt),
        (keep_own_confirmations, ATTEMPTS, monthly_attempt),
        (reports.keep_report_summaries, DELIVERIES, monthly_file),
        (prices.keep_latest_quotes, LOTS, lambda i: lot(saleyard=f"Yard {i}")),
    ],
)
def test_single_row_batch_scans_only_its_partition(
    spark, tmp_path, monkeypatch, job, schema, row
):
    source = FileStreamSource(
        spark,
        tmp_path / "in",
        schema,
        [list(map(row, range(1, 7))), [row(7)], [row(7)]],
    )
    scan, scanned_partitions = StoredTable.scan, set()

    def scan_spy(stored_table, segments):
        segments = list(segments)
        scanned_partitions.update(segment.part for segment in segments)
        return scan(stored_table, segments)

    monkeypatch.setattr(StoredTable, "scan", scan_spy)
    for batch_index in range(3):
        scanned_partitions.clear()
        source.deliver(batch_index)
        job(
            source.stream, str(tmp_path / "table"), str(tmp_path / "progress")
        ).awaitTermination()
    assert len(scanned_partitions) == 1 and None not in scanned_partitions


def test_follow_processes_new_files_while_running(spark, tmp_path):
    source = FileStreamSource(
        spark, tmp_path / "lots.parquet", LOTS, [[lot()], [lot(head_count=5)]]
    )
    table_path = str(tmp_path / "board")
    checkpoint_dir = str(tmp_path / "progress")
    query = follow(
        spark,
        "latest-quotes",
        str(tmp_path),
        table_path,
        checkpoint_dir,
        every="100 milliseconds",
    )
    try:
        for batch_index, heads in enumerate([10, 15]):
            source.deliver(batch_index)
            # The first call may return based on a file listing taken before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows(
                prices.read_latest_quotes(spark, table_path).select("heads"), [(heads,)]
            )
    finally:
        query.stop()


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_exactly_once_across_batches(spark, tmp_path, files):
    source_path = str(tmp_path / "numbers")
    batches = []
    spark.range(0, 30, numPartitions=files).write.parquet(source_path)

    def collect_batch(batch_df, label):
        batches.append([row.id for row in batch_df.collect()])

    stream_df = replay(spark, source_path, "id bigint")
    start_foreach_batch(
        stream_df, str(tmp_path / "progress"), collect_batch, None
    ).awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == list(range(30))
