"""Incremental Parquet tables built on editions, where write cost scales with the rows written.

A table may have integer-keyed partitions (``part``), such as months. A *segment* is one edition's
data for one partition. Each edition lists the table's live segments in a manifest, so readers open
only the latest edition and the partitions they need. Tiered compaction of small segments keeps both
the segment count per partition and write amplification logarithmic in the number of writes.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.operators.ranges import repartition_by_key
from yardbook.sources.editions import (
    Edition,
    Mode,
    iter_all_editions,
    iter_committed_editions,
    write_edition,
)
from yardbook.storage import exists, find_paths, no_rows, read_text_file, write_note

_MANIFEST = "_MANIFEST"


@dataclass(frozen=True)
class Segment:
    """One edition's data for one partition, stored in ``subfolder``.

    ``siblings`` is the edition's total segment count, and ``level`` is the compaction level.
    """

    edition: Edition
    subfolder: str
    siblings: int
    level: int = 0

    @property
    def part(self) -> int | None:
        """The segment's partition value, or None if it was written unpartitioned."""
        return int(self.subfolder.partition("=")[2]) if self.subfolder else None

    @property
    def folder(self) -> str:
        """The path of the segment's folder."""
        return f"{self.edition.folder}/{self.subfolder}".rstrip("/")


class StoredTable:
    """A table stored at ``root``. A missing path is treated as an empty table.

    ``part`` is the optional partition expression, which must be non-null for every row.
    """

    PART = "part"
    REPLACES_WHOLE = True
    PIECES_PER_MERGE = 8

    def __init__(
        self, spark: SparkSession, root: str, schema: str, part: Column | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.part = part

    def pieces(self) -> list[Segment]:
        """Return the live segments, oldest first, listing folders if an edition has no manifest."""
        live, without_manifest = [], []
        for edition in iter_committed_editions(self.spark, self.root):
            if manifest := read_text_file(self.spark, f"{edition.folder}/{_MANIFEST}"):
                entries = json.loads(manifest)
                live = [
                    Segment(Edition.holding(self.root, name), *rest)
                    for name, *rest in entries
                ]
                break
            # Only the manifest records what a compaction replaces, so ignore one that lacks it.
            if edition.mode != "merge":
                without_manifest.append(edition)
        for edition in reversed(without_manifest):
            live = self._after(live, edition)
        return live

    def scan(self, pieces: Iterable[Segment]) -> DataFrame:
        """Read the given segments, using one path per fully selected edition for faster listing."""
        pieces = list(pieces)
        segment_counts = Counter(segment.edition for segment in pieces)
        folders = {
            (
                segment.edition.folder
                if segment_counts[segment.edition] == segment.siblings
                else segment.folder
            )
            for segment in pieces
        }
        return (
            self._read(sorted(folders)) if folders else no_rows(self.spark, self.schema)
        )

    def read(self) -> DataFrame:
        """Read the table's current snapshot."""
        return self.scan(self.pieces())

    def read_parts_of(self, df: DataFrame, part: Column | None = None) -> DataFrame:
        """Read the partitions that ``df`` maps to; ``part`` overrides the partition expression."""
        return self.scan(self._pieces_for(df, part))

    def last_label(self) -> str | None:
        """Return the label of the latest non-compaction commit, used to detect replayed batches."""
        editions = iter_committed_editions(self.spark, self.root)
        return next(
            (edition.label for edition in editions if edition.mode != "merge"), None
        )

    def write(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Atomically append ``df``, compact if needed, and read the appended rows back."""
        edition = self.commit(df, "add", label)
        self.merge_small_pieces()
        return self._read([edition.folder])

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically replace the stored rows with ``df``."""
        self.commit(df, "replace", label)

    def commit(self, df: DataFrame, mode: Mode, label: str | None = None) -> Edition:
        """Write ``df`` and a manifest as the next edition, without compacting."""
        previous_segments = self.pieces()
        edition = self._store(df, mode, label)
        self._list(edition, self._after(previous_segments, edition))
        return edition

    def merge_small_pieces(self) -> None:
        """Run tiered compaction on each partition.

        When at least ``PIECES_PER_MERGE`` of a partition's newest segments share a level, they are
        compacted into one segment at the next level.
        """
        while True:
            live, runs_by_partition = self.pieces(), defaultdict(list)
            for segment in live:
                run = runs_by_partition[segment.part]
                run[:] = (
                    [*run, segment]
                    if run and run[-1].level == segment.level
                    else [segment]
                )
            eligible_runs = [
                run
                for run in runs_by_partition.values()
                if len(run) >= self.PIECES_PER_MERGE
            ]
            if not eligible_runs:
                return
            to_compact = {segment for run in eligible_runs for segment in run}
            edition = self.store_as_one(to_compact)
            compacted = [
                replace(segment, level=runs_by_partition[segment.part][0].level + 1)
                for segment in self._pieces_in(edition)
            ]
            self._list(
                edition,
                [segment for segment in live if segment not in to_compact] + compacted,
            )

    def superseded_folders(self) -> list[str]:
        """List the obsolete folders that new readers will not open, including abandoned writes."""
        live_paths = {segment.folder for segment in self.pieces()}
        committed = list(iter_committed_editions(self.spark, self.root))
        with_manifest = (
            edition
            for edition in committed
            if exists(self.spark, f"{edition.folder}/{_MANIFEST}")
        )
        data_writes = (edition for edition in committed if edition.mode != "merge")
        required_editions = {next(with_manifest, None), next(data_writes, None)}
        superseded = []
        for edition in list(iter_all_editions(self.spark, self.root))[1:]:
            segment_paths = {segment.folder for segment in self._pieces_in(edition)}
            if edition in required_editions or segment_paths & live_paths:
                superseded += segment_paths - live_paths - {edition.folder}
            else:
                superseded.append(edition.folder)
        return sorted(superseded)

    def store_as_one(self, pieces: Iterable[Segment]) -> Edition:
        """Compact the given segments into one edition, which is visible once it has a manifest."""
        return self._store(self.scan(pieces), "merge", None)

    def with_part(self, df: DataFrame) -> DataFrame:
        """Add the partition column."""
        return df.withColumn(self.PART, self.part)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column before writing; Spark splits oversized partitions."""
        return df.hint("rebalance", self.PART)

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _pieces_for(self, df: DataFrame, part: Column | None = None) -> list[Segment]:
        """Return the live segments in the partitions that ``df`` maps to, plus unpartitioned ones.

        Partition values are safe to collect: the date range or a fixed bucket count bounds them.
        """
        segments = self.pieces()
        if not segments or self.part is None:
            return segments
        partition_rows = (
            df.select(self.part if part is None else part).distinct().collect()
        )
        partition_values = {None, *(value for (value,) in partition_rows)}
        return [segment for segment in segments if segment.part in partition_values]

    def _pieces_in(self, edition: Edition) -> list[Segment]:
        names = find_paths(self.spark, edition.folder, "[^._]*")
        subfolders = {
            name if name.startswith(f"{self.PART}=") else "" for name in names
        }
        return [
            Segment(edition, subfolder, len(subfolders))
            for subfolder in sorted(subfolders)
        ]

    def _after(self, live: list[Segment], edition: Edition) -> list[Segment]:
        new_segments = self._pieces_in(edition)
        if edition.mode == "replace":
            replaced_partitions = {segment.part for segment in new_segments}
            live = (
                []
                if self.REPLACES_WHOLE
                else [
                    segment
                    for segment in live
                    if segment.part not in replaced_partitions
                ]
            )
        return live + new_segments

    def _store(self, df: DataFrame, mode: Mode, label: str | None) -> Edition:
        writer = df.write
        if self.part is not None:
            columns = [field.split()[0] for field in self.schema.split(",")]
            partitioned = self.arrange(self.with_part(df))
            writer = partitioned.select(*columns, self.PART).write.partitionBy(
                self.PART
            )
        return write_edition(
            self.spark, writer.format("parquet"), self.root, mode, label
        )

    def _list(self, edition: Edition, live: list[Segment]) -> None:
        entries = [
            (segment.edition.name, segment.subfolder, segment.siblings, segment.level)
            for segment in live
        ]
        write_note(self.spark, f"{edition.folder}/{_MANIFEST}", json.dumps(entries))


class KeyedTable(StoredTable):
    """A stored table whose writes are upserts: they replace all earlier rows with the same key.

    Reads select each key's latest edition (merge-on-read). All rows with the same key must be in
    the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        part: Column | None = None,
    ) -> None:
        super().__init__(spark, root, schema, part)
        self.key = list(key)

    def scan(
        self, pieces: Iterable[Segment], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read each key's latest rows from the segments, optionally only for keys in ``keys_df``."""
        pieces = list(pieces)
        df = stored = super().scan(pieces)
        has_multiple_editions = len({segment.edition for segment in pieces}) > 1
        if has_multiple_editions:
            edition = F.substring_index("_metadata.file_path", "/edition=", -1).substr(
                1, 10
            )
            df = df.withColumn("edition", edition)
        if keys_df is not None:
            df = df.join(keys_df.select(self.key).distinct(), self.key, "left_semi")
        elif has_multiple_editions:
            # Repartition first, or Spark would rank, and so sort, each scan task's entire input.
            df = repartition_by_key(df, self.key, stored.count())
        if has_multiple_editions:
            newest_first = Window.partitionBy(self.key).orderBy(F.desc("edition"))
            df = df.withColumn("age", F.rank().over(newest_first)).filter("age = 1")
        return df.select(stored.columns)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, or only those matching ``keys_df``, pruning other partitions."""
        segments = self.pieces() if keys_df is None else self._pieces_for(keys_df)
        return self.scan(segments, keys_df)

    def size(self) -> int:
        """Count the rows that a full read scans, including superseded ones."""
        return super().scan(self.pieces()).count()
