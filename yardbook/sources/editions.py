"""Atomic, versioned writes to plain folders.

Each write goes to a new numbered subfolder, an *edition*, which is committed only once Spark writes
its ``_SUCCESS`` marker. An edition appends to earlier ones, replaces them or compacts some of them::

    ledger/edition=0000000001-add/
    ledger/edition=0000000002-merge/
    summary/edition=0000000007-replace/

An interrupted job therefore never exposes partial output, and readers see the old rows until the
new ones are committed. Nothing is overwritten or deleted; ``superseded_folders`` lists what the
folder's owner can clean up. Each folder supports one writer at a time.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from yardbook.storage import exists, find_paths, iter_paths_reversed

Mode = Literal["add", "replace", "merge"]

_EDITION_NAME_PATTERN = re.compile(r"edition=(\d+)-(add|replace|merge)(?:-([^/]+))?")


@dataclass(frozen=True)
class Edition:
    """A single versioned write. ``label`` identifies the run or batch that produced it."""

    root: str
    number: int
    mode: Mode
    label: str | None

    @classmethod
    def holding(cls, root: str, path: str) -> "Edition | None":
        """Parse the edition from a path relative to ``root``, or return None if it has none."""
        match = _EDITION_NAME_PATTERN.match(path)
        return match and cls(root, int(match[1]), match[2], match[3])

    @property
    def name(self) -> str:
        """The name of the edition's folder."""
        return "-".join(
            filter(None, [f"edition={self.number:010d}", self.mode, self.label])
        )

    @property
    def folder(self) -> str:
        """The path of the edition's folder."""
        return f"{self.root}/{self.name}"


def iter_all_editions(spark: SparkSession, root: str) -> Iterator[Edition]:
    """Iterate over all editions under ``root``, committed or not, newest first."""
    names = iter_paths_reversed(spark, root, "edition=*")
    return filter(None, (Edition.holding(root, name) for name in names))


def iter_committed_editions(spark: SparkSession, root: str) -> Iterator[Edition]:
    """Iterate over committed editions, newest first, checking ``_SUCCESS`` markers lazily."""
    return (
        edition
        for edition in iter_all_editions(spark, root)
        if exists(spark, f"{edition.folder}/_SUCCESS")
    )


def uses_editions(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` contains any editions, committed or not."""
    return any(iter_all_editions(spark, root))


def list_editions(spark: SparkSession, root: str) -> list[Edition]:
    """List the committed editions under ``root``, oldest first."""
    return list(iter_committed_editions(spark, root))[::-1]


def live_editions(spark: SparkSession, root: str) -> list[Edition]:
    """Return the current snapshot's editions: the latest replacement and all later appends."""
    live = []
    for edition in iter_committed_editions(spark, root):
        live.append(edition)
        if edition.mode == "replace":
            break
    return live[::-1]


def live_folders(spark: SparkSession, root: str) -> list[str]:
    """Return the live editions' folders, or raise ``FileNotFoundError`` if there are none."""
    folders = [edition.folder for edition in live_editions(spark, root)]
    if not folders:
        raise FileNotFoundError(f"Nothing has been published under {root}")
    return folders


def write_edition(
    spark: SparkSession,
    writer: DataFrameWriter,
    root: str,
    mode: Mode,
    label: str | None = None,
) -> Edition:
    """Save a configured writer's output as the next edition of ``root``."""
    latest = next(iter_all_editions(spark, root), None)
    if not latest and find_paths(spark, root, "[^._]*"):
        raise ValueError(f"{root} already holds other data, which editions would hide")
    edition = Edition(root, latest.number + 1 if latest else 1, mode, label)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
        edition.folder
    )
    return edition


def publish(df: DataFrame, root: str) -> DataFrame:
    """Atomically replace the table at ``root`` with ``df`` and read the stored rows back."""
    spark = df.sparkSession
    edition = write_edition(spark, df.write.format("parquet"), root, "replace")
    return spark.read.schema(df.schema).parquet(edition.folder)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the current snapshot of the Parquet table published under ``root``."""
    return spark.read.parquet(*live_folders(spark, root))
