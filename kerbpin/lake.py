"""Parquet tables with atomic commits, so readers never see a partial write.

Overwriting a Parquet directory in place destroys the table if the job fails midway or the new data
is derived from the old. Instead, each write goes to its own numbered directory (a part), which is
committed by creating its _SUCCESS marker::

    00000001-full/      full table snapshot
    00000002-more/      appended rows
    00000003-since2/    compacted rows from part 2 onwards
    00000004-patch/     replacement partitions (sections), each in a ``section=NAME`` subdirectory

Commits need no renames, so this also works on object stores. A table supports one writer at a time.
"""

import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbpin import files
from kerbpin.lineage import new_temp_path
from kerbpin.settings import get_setting

# Partition for a write's intermediate data; excluded from table reads.
SCRATCH = "scratch"

_PART_NAME = re.compile(
    r"(?P<number>\d{8,})-(?P<kind>full|more|patch|since(?P<first>\d+))(?:-(?P<label>[\w.-]+))?"
)
_SECTION = "section"
_SUCCESS_MARKER = "_SUCCESS"


class _Part(NamedTuple):
    """A directory containing the writes numbered ``first`` through ``number``."""

    number: int
    first: int
    kind: str
    label: str | None
    path: str


class PendingWrite:
    """An in-progress write that is invisible to readers until it is committed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def write(self, df: DataFrame, partition: str | None = None) -> DataFrame:
        """Write ``df`` as the whole part or as one partition, and return it read back from storage."""
        _writer_without_success_marker(df).parquet(self._folder(partition))
        return self.read(df.schema, partition)

    def write_sections(self, df: DataFrame, partition_col: Column) -> None:
        """Write ``df`` partitioned by ``partition_col`` in a single pass."""
        _writer_without_success_marker(
            df.withColumn(_SECTION, partition_col)
        ).partitionBy(_SECTION).parquet(self._path)

    def read(self, schema: StructType, partition: str | None = None) -> DataFrame:
        """Read the rows written so far, optionally from a single partition."""
        folder = self._folder(partition)
        return _read_parquet(
            self._spark, [folder] if files.exists(self._spark, folder) else [], schema
        )

    def _folder(self, partition: str | None) -> str:
        return (
            files.join_path(self._path, f"{_SECTION}={partition}")
            if partition
            else self._path
        )


class StoredTable:
    """A table in one directory, made up of its latest committed snapshot and all later commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own_folders: list[str] = []

    def folders(self) -> list[str]:
        """Return the plain Parquet directories that make up the current table; all others can be expired."""
        return [folder for _, folder in self._sections()]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._live_parts())

    def last_label(self) -> str | None:
        """Return the label of the latest commit, which tells a restarted job where to resume."""
        return next((part.label for part in self._live_parts()), None)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read a snapshot of the table, which is unaffected by later writes until its directories expire.

        If ``schema`` is given, a missing table reads as an empty DataFrame.
        """
        folders = self.folders()
        if not folders and schema is None:
            raise FileNotFoundError(f"No finished table at {self.path}.")
        return _read_parquet(self.spark, folders, schema)

    def overwrite(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the written rows."""
        with self.draft(label) as pending:
            return pending.write(df)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Atomically append ``df`` and return the written rows."""
        with self.draft(label, "more") as pending:
            return pending.write(df)

    def start_from(self, build_initial_df: Callable[[], DataFrame]) -> "StoredTable":
        """Initialise the table with ``build_initial_df()`` if it does not exist."""
        if not self.exists():
            self.overwrite(build_initial_df())
        return self

    def patch(
        self,
        changes: DataFrame,
        partition_col: Column,
        merge: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Rewrite only the partitions affected by ``changes``, applying ``merge`` to their existing rows.

        ``partition_col`` must have bounded cardinality, and ``merge`` must not empty any partition. A table
        with unpartitioned data is fully rewritten once to partition it.
        Returns the unaffected rows, which were not passed to ``merge``.
        """
        affected_partitions = {
            name for (name,) in changes.select(partition_col).distinct().collect()
        }
        if not affected_partitions:
            return self.read(changes.schema)
        partitions = self._sections()
        unpartitioned = any(name is None for name, _ in partitions)
        folders = [
            folder
            for name, folder in partitions
            if unpartitioned or name in affected_partitions
        ]
        merged = merge(_read_parquet(self.spark, folders, changes.schema)).withColumn(
            _SECTION, partition_col
        )
        with self.draft(kind="full" if unpartitioned else "patch") as pending:
            pending.write_sections(
                merged.hint("rebalance", _SECTION) if unpartitioned else merged,
                F.col(_SECTION),
            )
        return _read_parquet(
            self.spark,
            [folder for _, folder in partitions if folder not in folders],
            changes.schema,
        )

    def compact(self, merge: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Compact the latest appended parts using ``merge`` once the table exceeds ``table.maxParts``.

        A part is only recompacted with at least as many newer writes as it contains, so each row is
        rewritten O(log n) times. Full snapshots are never compacted.
        """
        parts = list(self._live_parts())
        appended = list(
            takewhile(lambda part: part.kind not in ("full", "patch"), parts)
        )
        if (
            len(parts) <= int(get_setting(self.spark, "table.maxParts"))
            or len(appended) < 2
        ):
            return
        to_compact = appended[:2]
        to_compact += takewhile(
            lambda part: part.number - part.first < appended[0].number - part.number,
            appended[2:],
        )
        with self.draft(to_compact[0].label, f"since{to_compact[-1].first}") as pending:
            pending.write(
                merge(self.spark.read.parquet(*(part.path for part in to_compact)))
            )

    @contextmanager
    def draft(
        self, label: str | None = None, kind: str = "full"
    ) -> Iterator[PendingWrite]:
        """Open a multi-step write that commits when the block exits without an exception."""
        number = 1 + max((part.number for part in self._parts()), default=0)
        name = f"{number:08d}-{kind}" + (f"-{label}" if label else "")
        if not _PART_NAME.fullmatch(name):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        path = files.join_path(self.path, name)
        yield PendingWrite(self.spark, path)
        files.create_empty(self.spark, files.join_path(path, _SUCCESS_MARKER))
        self._own_folders.append(path)
        self._expire_own_folders()

    def _expire_own_folders(self) -> None:
        """Remove superseded folders beyond ``table.keepSuperseded``, but only those written here."""
        retention_count = int(get_setting(self.spark, "table.keepSuperseded"))
        if len(self._own_folders) <= retention_count:
            return
        live_paths = {part.path for part in self._live_parts()}
        superseded_paths = [
            path for path in reversed(self._own_folders) if path not in live_paths
        ]
        for path in superseded_paths[retention_count:]:
            files.remove_folder(self.spark, path)
            self._own_folders.remove(path)

    def _parts(self) -> list[_Part]:
        parts = []
        for match in filter(
            None, map(_PART_NAME.fullmatch, files.list_names(self.spark, self.path))
        ):
            number = int(match["number"])
            path = files.join_path(self.path, match[0])
            parts.append(
                _Part(
                    number,
                    int(match["first"] or number),
                    match["kind"],
                    match["label"],
                    path,
                )
            )
        return parts

    def _live_parts(self) -> Iterator[_Part]:
        """Yield the committed parts that have not been superseded, newest first."""
        superseded_from = math.inf
        for part in sorted(self._parts(), key=lambda part: part.number, reverse=True):
            if part.number < superseded_from and files.exists(
                self.spark, files.join_path(part.path, _SUCCESS_MARKER)
            ):
                yield part
                superseded_from = 0 if part.kind == "full" else part.first

    def _sections(self) -> list[tuple[str | None, str]]:
        """Return the live ``(partition name, directory)`` pairs, oldest first; the name is None if unpartitioned."""
        partitions, seen = [], {SCRATCH}
        for part in self._live_parts():
            subfolders = files.list_names(self.spark, part.path, prefix=f"{_SECTION}=")
            paths = {
                subfolder.partition("=")[2]: files.join_path(part.path, subfolder)
                for subfolder in subfolders
            }
            partitions[:0] = (
                [item for item in paths.items() if item[0] not in seen]
                if paths
                else [(None, part.path)]
            )
            seen |= paths.keys()
        return partitions


class Lake:
    """Output directory for a job's tables: ``root``, or a new path in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_temp_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the lake root."""
        return files.join_path(self.root, name)

    def table(self, name: str) -> StoredTable:
        """Return a handle to the table ``name``, which may not exist yet."""
        return StoredTable(self.spark, self.path(name))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols)


def _read_parquet(
    spark: SparkSession, folders: list[str], schema: StructType | None
) -> DataFrame:
    if not folders:
        return empty_frame(spark, schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(*folders)


def _writer_without_success_marker(df: DataFrame) -> DataFrameWriter:
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
