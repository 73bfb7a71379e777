"""Versioned Parquet stores that remain readable during rewrites and after failed writes.

Every write goes to a new ``revision=N`` directory and is committed once its manifest exists.
Nothing is overwritten or deleted, so jobs are always safe to rerun. Each store supports one
writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from lendlens.sources.filesystem import FileSystem

_REVISION = "revision"
_MANIFEST = "_manifest.json"
_BATCH_NO = "_batch_no"

# Upper bound on the number of updates merged when reading a keyed table.
UPDATES_PER_COMPACTION = 100

# Number of equally sized log segments that are compacted into one larger segment.
SEGMENTS_PER_COMPACTION = 32


class EmptyStoreError(LookupError):
    """Raised when reading a store that has no committed writes."""


def validate_name(name: str) -> str:
    """Validate that a version or run name is safe to use as a single directory name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"{name!r} may only hold letters, digits, '_', '.' and '-'")
    return name


@dataclass(frozen=True)
class Revision:
    number: int
    path: str
    manifest: dict[str, Any]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.manifest["schema"])


class RevisionStore:
    """Stores committed revisions of a table, model or JSON document under one directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = FileSystem(spark, root)
        self._last_used = 0

    def path_of(self, number: int) -> str:
        return f"{self.root}/{_REVISION}={number}"

    def _numbers(self) -> list[int]:
        matches = (
            re.fullmatch(rf"{_REVISION}=(\d+)", n) for n in self._files.names(self.root)
        )
        return [int(match[1]) for match in matches if match]

    def _unused_number(self) -> int:
        """Allocate the next revision number.

        Only the first write lists the directory, so a long-running stream does not slow down.
        """
        self._last_used = (self._last_used or max(self._numbers(), default=0)) + 1
        while self._files.exists(self.path_of(self._last_used)):
            self._last_used += 1
        return self._last_used

    def commit(
        self, manifest: dict[str, Any], write_fn: Callable[[str], None] | None = None
    ) -> int:
        """Write a new revision with ``write_fn``, commit its manifest and return its number."""
        number = self._unused_number()
        if write_fn:
            write_fn(self.path_of(number))
        manifest_json = json.dumps(manifest, indent=1)
        self._files.create_text(f"{self.path_of(number)}/{_MANIFEST}", manifest_json)
        return number

    def newest_first(self) -> Iterator[Revision]:
        for number in sorted(self._numbers(), reverse=True):
            path = self.path_of(number)
            if self._files.exists(f"{path}/{_MANIFEST}"):
                manifest = json.loads(self._files.read_text(f"{path}/{_MANIFEST}"))
                yield Revision(number, path, manifest)

    def exists(self) -> bool:
        return any(self.newest_first())

    def newest(self) -> Revision:
        revision = next(self.newest_first(), None)
        if revision is None:
            raise EmptyStoreError(f"nothing is stored in {self.root}")
        return revision


class StoredTable(RevisionStore):
    """A table whose data and metadata are fully replaced by each write."""

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), **metadata: Any
    ) -> int:
        manifest = {**metadata, "schema": df.schema.jsonValue()}
        return self.commit(manifest, df.write.partitionBy(*partition_by).parquet)

    def read(self) -> DataFrame:
        revision = self.newest()
        return self.spark.read.schema(revision.schema).parquet(revision.path)


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        compact_every: int = UPDATES_PER_COMPACTION,
    ):
        self.key = key
        self.compact_every = compact_every
        self._table = StoredTable(spark, root)

    def exists(self) -> bool:
        return self._table.exists()

    def replace(self, df: DataFrame) -> None:
        self._table.write(df, whole=True)

    def upsert(self, df: DataFrame) -> None:
        """Update or insert the rows of ``df``, which must not contain duplicate keys."""
        latest = next(self._table.newest_first(), None)
        n_updates = 1 + (latest.manifest.get("n_updates", 0) if latest else 0)
        self._table.write(df, whole=False, n_updates=n_updates)
        if n_updates >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Merge the updates into a new full snapshot, so that reads need only a scan."""
        self.replace(self.read())

    def read(self) -> DataFrame:
        """Return the latest snapshot, if any, merged with each key's latest subsequent update."""
        schema = self._table.newest().schema
        reader = self._table.spark.read.schema(schema).option(
            "basePath", self._table.root
        )
        snapshot, update_paths = None, []
        for revision in self._table.newest_first():
            if revision.manifest["whole"]:
                snapshot = reader.parquet(revision.path)
                break
            update_paths.append(revision.path)
        if not update_paths:
            return snapshot.select(schema.names)
        current = updates = reader.parquet(*update_paths)
        if len(update_paths) > 1:
            row_num = row_number().over(
                Window.partitionBy(self.key).orderBy(desc(_REVISION))
            )
            current = (
                updates.withColumn("_age", row_num).filter("_age = 1").drop("_age")
            )
        if snapshot is not None:
            current = current.unionByName(snapshot.join(updates, self.key, "left_anti"))
        return current.select(schema.names)


class RunStore:
    """Stores one table per named run. Rewriting a run replaces only that run's table."""

    def __init__(self, spark: SparkSession, root: str, run_column: str = "run_version"):
        self.spark = spark
        self.root = root
        self.run_column = run_column

    def table(self, run: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.root}/{self.run_column}={validate_name(run)}"
        )

    def write(self, run: str, df: DataFrame, **metadata: Any) -> None:
        self.table(run).write(df, **metadata)

    def _last_first(self) -> Iterator[tuple[str, Revision]]:
        """Lazily yield each committed run and its latest revision, in descending name order."""
        prefix = f"{self.run_column}="
        for name in reversed(FileSystem(self.spark, self.root).names(self.root)):
            run = name.removeprefix(prefix)
            if run != name and (revision := next(self.table(run).newest_first(), None)):
                yield run, revision

    def runs(self) -> list[str]:
        """Return the sorted names of the committed runs."""
        return sorted(run for run, _ in self._last_first())

    def latest(self) -> str:
        """Return the committed run whose name sorts last, regardless of write time."""
        for run, _ in self._last_first():
            return run
        raise EmptyStoreError(f"there is no run in {self.root}")

    def read(self, run: str) -> DataFrame:
        return self._read([self.table(run).newest()])

    def read_all(self) -> DataFrame:
        return self._read([revision for _, revision in self._last_first()])

    def read_latest(self) -> DataFrame:
        return self.read(self.latest())

    def _read(self, revisions: Sequence[Revision]) -> DataFrame:
        if not revisions:
            raise EmptyStoreError(f"there is no run in {self.root}")
        columns = revisions[0].schema.names
        reader = self.spark.read.schema(
            revisions[0].schema.add(self.run_column, "string")
        )
        df = reader.option("basePath", self.root).parquet(*(r.path for r in revisions))
        return df.select(self.run_column, *columns)


class _LogSegment(NamedTuple):
    """A revision containing ``n_batches`` log batches. ``batch`` is None after compaction."""

    revision: int
    n_batches: int
    batch: str | None


class BatchLog:
    """A table that a stream or a recurring job appends to, one named batch at a time.

    The latest manifest lists all segments, so a read opens only that manifest. Size-tiered
    compaction merges equally sized segments, so both the segment count and write amplification
    grow logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        batch_column: str,
        fold_every: int = SEGMENTS_PER_COMPACTION,
    ):
        self.batch_column = batch_column
        self.fold_every = fold_every
        self._table = StoredTable(spark, root)

    def _state(self) -> tuple[list[_LogSegment], StructType | None]:
        for latest in self._table.newest_first():
            latest_segment = _LogSegment(latest.number, *latest.manifest["piece"])
            return [
                *map(_LogSegment._make, latest.manifest["earlier"]),
                latest_segment,
            ], latest.schema
        return [], None

    def _scan(self, segments: Sequence[_LogSegment], schema: StructType) -> DataFrame:
        paths = (self._table.path_of(segment.revision) for segment in segments)
        return self._table.spark.read.schema(schema).parquet(*paths)

    def _add(
        self,
        earlier: list[_LogSegment],
        df: DataFrame,
        n_batches: int,
        batch: str | None,
        **metadata,
    ) -> list[_LogSegment]:
        revision_number = self._table.write(
            df, earlier=earlier, piece=(n_batches, batch), **metadata
        )
        return [*earlier, _LogSegment(revision_number, n_batches, batch)]

    def n_batches(self) -> int:
        return sum(segment.n_batches for segment in self._state()[0])

    def write(self, batch: str, df: DataFrame, **metadata: Any) -> DataFrame:
        """Append a batch and return its stored rows. Rewriting the latest batch replaces it."""
        segments, schema = self._state()
        if segments and segments[-1].batch == batch:
            segments.pop()
        while len(tail := segments[-self.fold_every :]) == self.fold_every:
            if tail[0].n_batches != tail[-1].n_batches:
                break
            compacted = (
                self._scan(tail, schema),
                tail[0].n_batches * self.fold_every,
                None,
            )
            segments = self._add(segments[: -self.fold_every], *compacted)
        batch_number = lit(sum(segment.n_batches for segment in segments)).cast(
            "bigint"
        )
        batch_df = df.select(
            lit(batch).alias(self.batch_column), "*", batch_number.alias(_BATCH_NO)
        )
        segments = self._add(segments, batch_df, 1, batch, **metadata)
        return self._scan(segments[-1:], df.schema)

    def read_all(self, skip: int = 0) -> DataFrame:
        """Return all rows with their batch name, excluding the first ``skip`` batches."""
        segments, schema = self._state()
        if not segments:
            raise EmptyStoreError(f"there is no batch in {self._table.root}")
        return (
            self._scan(segments, schema).filter(col(_BATCH_NO) >= skip).drop(_BATCH_NO)
        )
