"""Test stored tables, the history table, and file import and export."""

import csv
import math
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import Stopped, lot, lots_table, inject_failure, table
from tests.comparison import assert_rows
from yardbook.jobs.maintenance import (
    compact_history,
    import_history_csv,
    list_superseded,
    migrate_history,
)
from yardbook.schema import HEADINGS
from yardbook.session import run_concurrently
from yardbook.sources import stored as stored_module
from yardbook.sources.csv_files import (
    FILE_ORDER,
    read_history_csv,
    read_history_records,
    write_history_csv,
)
from yardbook.sources.editions import list_editions, publish, read_published
from yardbook.sources.history import History
from yardbook.sources.ledger import Ledger
from yardbook.sources.sheets import read_sheets, write_sheets
from yardbook.sources.stored import KeyedTable, StoredTable
from yardbook.storage import (
    drop_materialized,
    exists,
    materialize,
    read_text_file,
    scratch_folder,
    scratch_scope,
    write_note,
)

PAIRS_SCHEMA = "name string, value int"
MARCH = date(2025, 3, 5)


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    root = str(tmp_path)
    publish(table(spark, PAIRS_SCHEMA, [("a", 1)]), root)
    with pytest.raises(Exception, match="lost"):
        publish(
            spark.range(1).select(F.raise_error("lost").cast("int").alias("value")),
            root,
        )
    assert_rows(read_published(spark, root), [("a", 1)])
    publish(table(spark, PAIRS_SCHEMA, [("b", 2)]), root)
    assert_rows(read_published(spark, root), [("b", 2)])
    assert list_superseded(spark, root) == [
        f"{root}/edition={n:010d}-replace" for n in (1, 2)
    ]


def test_read_ignores_uncommitted_version(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), PAIRS_SCHEMA)
    writer_without_marker = table(spark, PAIRS_SCHEMA, [("half", 0)]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(str(tmp_path / "edition=0000000001-add"))
    assert_rows(stored_table.read(), [])
    stored_table.write(table(spark, PAIRS_SCHEMA, [("whole", 1)]))
    assert_rows(stored_table.read(), [("whole", 1)])


def test_publish_rejects_directory_with_unrelated_data_without_modifying_it(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="other data"):
        publish(table(spark, PAIRS_SCHEMA, []), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_upserts_replace_rows_by_key_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "PIECES_PER_MERGE", 3)
    keyed_table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["name"])
    batches = [
        [("a", 1), ("a", 2), ("b", 1)],
        [("a", 3)],
        [("c", 1)],
        [("c", 2), ("c", 3)],
    ]
    for batch_index, rows in enumerate(batches):
        keyed_table.write(table(spark, PAIRS_SCHEMA, rows), label=f"run-{batch_index}")
    assert_rows(keyed_table.read(), [("a", 3), ("b", 1), ("c", 2), ("c", 3)])
    assert_rows(keyed_table.read(table(spark, PAIRS_SCHEMA, [("b", 0)])), [("b", 1)])
    assert keyed_table.last_label() == "run-3"
    assert len({Path(file).parent for file in keyed_table.read().inputFiles()}) == 2


def test_small_writes_compact_per_partition_with_low_write_amplification(
    spark, tmp_path
):
    stored_table = StoredTable(spark, str(tmp_path), PAIRS_SCHEMA, F.col("value") % 2)
    rows = [("other part", 1), *(("busy part", 2 * i) for i in range(30))]
    for row in rows:
        stored_table.write(table(spark, PAIRS_SCHEMA, [row]))
    assert [(segment.part, segment.level) for segment in stored_table.pieces()] == [
        (1, 0),
        *[(0, 1)] * 3,
        *[(0, 0)] * 6,
    ]
    assert spark.read.parquet(str(tmp_path)).count() == len(rows) + 24
    for directory in list_superseded(spark, stored_table.root):
        shutil.rmtree(directory)
    assert_rows(stored_table.read(), rows)


@pytest.mark.parametrize("stopped_manifest", [2, 3])
def test_failure_before_manifest_write_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, stopped_manifest
):
    monkeypatch.setattr(StoredTable, "PIECES_PER_MERGE", 2)
    stored_table = StoredTable(spark, str(tmp_path), PAIRS_SCHEMA)
    inject_failure(monkeypatch, stored_module, "write_note", stopped_manifest)
    stored_table.write(table(spark, PAIRS_SCHEMA, [("a", 1)]), "first")
    with pytest.raises(Stopped):
        stored_table.write(table(spark, PAIRS_SCHEMA, [("b", 2)]), "second")
    assert stored_table.last_label() == "second"
    stored_table.write(table(spark, PAIRS_SCHEMA, [("c", 3)]))
    assert_rows(stored_table.read(), [("a", 1), ("b", 2), ("c", 3)])


def test_ledger_sequence_continues_after_compaction_and_empty_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Ledger, "PIECES_PER_MERGE", 2)
    ledger = Ledger(spark, str(tmp_path))
    for seq, month in enumerate([3, 4, 4, 3], 1):
        ledger.write(
            table(spark, ledger.schema, [(seq, "Alder", f"{seq}/{month}/2025")])
        )
        ledger.write(table(spark, ledger.schema, []))
        assert ledger.last_seq() == seq


def test_history_compaction_keeps_lots_and_detects_rewritten_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StoredTable, "PIECES_PER_MERGE", 2)
    history = History(spark, str(tmp_path))
    rows = [lot(report_date=MARCH), lot(), lot(head_count=1)]
    for row in rows:
        history.add(lots_table(spark, [row]))
        history.merge_small_pieces()
    assert_rows(history.read(), lots_table(spark, rows))
    assert len(history.read().inputFiles()) == 2
    assert history.added_after(2) is None


def test_only_materialized_tables_can_be_dropped(spark, tmp_path):
    materialized_df = materialize(spark.range(1))
    files = materialized_df.inputFiles()
    drop_materialized(materialized_df)
    assert not any(exists(spark, file) for file in files)
    with pytest.raises(KeyError):
        drop_materialized(publish(spark.range(1), str(tmp_path)))


def test_scratch_space_uses_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(1))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_directories_created_inside_it(spark):
    unscoped_dir = scratch_folder(spark, "outside")
    with scratch_scope(spark):
        (scoped_dir,) = run_concurrently(spark, lambda: scratch_folder(spark, "inside"))
        assert exists(spark, scoped_dir)
    assert exists(spark, unscoped_dir) and not exists(spark, scoped_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "stage")


def test_history_deduplicates_lots_with_null_safe_equality(spark, tmp_path):
    history = History(spark, str(tmp_path / "history"))
    assert_rows(history.read(), [])
    edge_cases = [
        lot(head_count=None),
        lot(saleyard=None, report_date=None),
        lot(category="Steer "),
    ]
    history.add(lots_table(spark, [*edge_cases, *edge_cases]))
    history.add(
        lots_table(spark, [*edge_cases, lot(head_count=math.nan), lot()]),
        label="second",
    )
    assert_rows(history.read(), lots_table(spark, [*edge_cases, lot()]))
    assert_rows(history.added_by("second"), lots_table(spark, [lot()]))


def test_history_reads_and_rewrites_only_affected_month_partitions(spark, tmp_path):
    history = History(spark, str(tmp_path))
    unmatched = [lot(report_date=MARCH), lot(report_date=None), lot(saleyard="ALDER")]
    history.add(
        lots_table(spark, [*unmatched, lot(), lot(saleyard="Alder\xa0", head_count=3)])
    )
    assert all(
        "=202504" in file for file in history.read(date(2025, 4, 2)).inputFiles()
    )

    history.replace_reports(lots_table(spark, [lot(head_count=99)] * 2))
    assert_rows(history.read(), lots_table(spark, [*unmatched, lot(head_count=99)]))
    latest_dir = Path(list_editions(spark, history.root)[-1].folder)
    assert [month.name for month in latest_dir.glob("report_month=*")] == [
        "report_month=202504"
    ]
    old_april_partition = f"{history.root}/edition=0000000001-add/report_month=202504"
    assert list_superseded(spark, history.root) == [old_april_partition]


def test_in_place_compaction_keeps_previous_snapshot_readable(spark, tmp_path):
    history = History(spark, str(tmp_path))
    rows = [lot(), lot(head_count=5), lot(report_date=None)]
    for row in rows:
        history.add(lots_table(spark, [row]))
    snapshot_df = history.read()
    assert_rows(
        compact_history(spark, history.root, history.root),
        [(date(2025, 4, 1), 2, 2, 15, 15), (None, 1, 1, 10, 10)],
    )
    assert len(history.read().inputFiles()) == 2
    assert_rows(snapshot_df, history.read())


def test_csv_export_round_trips_and_writes_standard_csv(spark, tmp_path):
    labels = [" pad\t", "a,b", '"', 'say "hi"', "#", "\\", "é"]
    labels += ["two\nlines", "cr\ronly", "crlf\r\nend"]
    rows = [lot(saleyard=text, category=text, head_count=0.1 + 0.2) for text in labels]
    rows += [{}, lot(avg_lwt_ckg=1e-300), lot(saleyard="Saleyard"), lot(), lot()]
    lossy_row = lot(category="", head_count=math.inf)
    write_history_csv(lots_table(spark, [*rows, lossy_row]), str(tmp_path))
    expected_df = lots_table(spark, [*rows, lot(category=None, head_count=None)])
    actual_df = read_history_csv(spark, str(tmp_path))
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )

    records = []
    for file in tmp_path.glob("*/*.csv"):
        with file.open(encoding="utf-8", newline="") as text:
            header, *lines = csv.reader(text)
        assert header == list(HEADINGS.values())
        records += lines
    assert {record[0] for record in records} >= set(labels)
    assert {record[1] for record in records} == {"16/04/2025", ""}


def test_csv_reader_maps_columns_by_file_header(spark, tmp_path):
    file = tmp_path / "old.csv"
    file.write_bytes(
        b"Head Count,Saleyard,Report Date\r\nNQ,Alder,5/3/2025\r\n12.0,N/A,soon\r\n"
    )
    expected = [
        {"saleyard": "Alder", "report_date": MARCH},
        {"saleyard": "N/A", "head_count": 12},
    ]
    assert_rows(read_history_csv(spark, str(file)), lots_table(spark, expected))
    file.write_bytes(b"Head Count,Saleyard\n1,Alder,surplus\n")
    with pytest.raises(Exception, match="header"):
        read_history_csv(spark, str(file)).collect()


def test_csv_import_maps_reordered_columns_by_name(spark, tmp_path):
    header = ",".join(sorted(HEADINGS.values(), key="Head Change".__eq__))
    file = tmp_path / "combined.csv"
    file.write_text(
        f"{header}\nAlder,16/04/2025,Steer,200-280,Feeder,10,,,400,,,,1000,2\n"
    )
    imported_df = import_history_csv(
        spark, str(file), f"{tmp_path}/history", f"{tmp_path}/out"
    )
    assert_rows(imported_df.drop("line_no"), lots_table(spark, [lot(head_change=2)]))


def test_migration_uses_file_headers_keeps_duplicates_and_is_idempotent(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 64})
    # Synthetic files with some deliberately malformed records.
    cow_records = 'Cow,"a, b",second\r\n' * 9
    files = {
        "split up.csv": "\ufeffCategory,Note,Category\r\n" + cow_records + "cut,\r\n",
        "spans.csv": '\ufeff"Saleyard",Head Count\n"two\r\nlines ""x""",3\n5" pipe,4\n,,\n',
        "strange.csv": "a,b\n1,2\n",
    }
    source = tmp_path / "own"
    history_dir = str(tmp_path / "history")
    source.mkdir()
    for name, text in files.items():
        (source / name).write_bytes(text.encode())
    expected = [{"category": "Cow"}] * 9
    expected += [{"saleyard": 'two\r\nlines "x"', "head_count": 3}]
    expected += [{"saleyard": '5" pipe', "head_count": 4}]
    for _ in range(2):
        assert_rows(
            migrate_history(spark, str(source), history_dir),
            lots_table(spark, expected),
        )
    quarantined_df = read_published(spark, f"{history_dir}/_quarantine").select(
        "line_text"
    )
    assert_rows(quarantined_df, [("cut,",), (",,",), ("1,2",)])


def test_multiline_csv_is_split_across_tasks(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 64})
    # Synthetic records that deliberately include stray and unclosed quotes.
    fields = {
        '5" pipe': '5" pipe',
        '"a\r\n\nb\rc ""d"",\n"': 'a\r\n\nb\rc "d",\n',
        '"' + "long\n" * 30 + 'end"': "long\n" * 30 + "end",
        "plain": "plain",
    }
    records = "".join(
        f'{field},"x\ny"{eol}' for eol in ("\n", "\r\n", "\r") for field in fields
    )
    file = tmp_path / "history.csv"
    file.write_bytes(f'Saleyard,Note\n{records}open,"never closed\nlast,z'.encode())
    rows = read_history_records(spark, str(file)).filter("is_record").collect()
    rows.sort(key=lambda row: [row[name] for name in FILE_ORDER])
    assert [row.saleyard for row in rows] == [*fields.values()] * 3 + ["open", "last"]
    assert not any(row.malformed for row in rows)
    assert len({row["split"] for row in rows}) > 3


def test_csv_import_quarantines_malformed_lines(spark, tmp_path):
    line = "Alder,16/04/2025,Steer,200-280,Feeder,10.0,,,,400,NQ,,,1000"
    file = tmp_path / "combined.csv"
    file.write_text(
        "\n".join([",".join(HEADINGS.values()), line, "", "Alder,cut", line])
    )
    history_dir = str(tmp_path / "history")
    out = str(tmp_path / "out")
    assert_rows(
        import_history_csv(spark, str(file), history_dir, out).select("line_no"),
        [(2,), (5,)],
    )
    assert_rows(History(spark, history_dir).read(), lots_table(spark, [lot()]))
    assert_rows(read_published(spark, f"{out}/malformed_lines"), [(4, "Alder,cut")])


def test_sheets_use_distinct_directories_and_keep_all_rows_on_name_collision(
    spark, tmp_path
):
    root, prefix = str(tmp_path), "x" * 31
    categories = [
        "",
        " ",
        "a/b",
        "a b",
        "Cow",
        "COW",
        "\N{COW}" * 31,
        f"{prefix}1",
        f"{prefix}2",
    ]
    write_sheets(lots_table(spark, [lot(category="Stale")]), root)
    write_sheets(
        lots_table(spark, [lot(category=name) for name in [*categories, None]]), root
    )
    sheets_df = read_sheets(spark, root)
    assert_rows(
        sheets_df.select("category", "sheet"),
        [(name, name[:31]) for name in categories],
    )
    assert len({Path(file).parent.name.lower() for file in sheets_df.inputFiles()}) == 8
    assert read_sheets(spark, root, sheet=prefix).count() == 2


def test_write_note_can_be_retried_after_partial_write(spark, tmp_path):
    path = str(tmp_path / "_NOTE")
    # The deliberate lone surrogate makes the write fail after its temporary file is opened.
    with pytest.raises(UnicodeEncodeError):
        write_note(spark, path, "\ud800")
    assert read_text_file(spark, path) is None
    write_note(spark, path, "whole")
    assert read_text_file(spark, path) == "whole"
