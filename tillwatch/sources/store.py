"""Versioned job outputs that are safe to rerun: each write creates a new directory, committed by a marker file.

Nothing is overwritten or deleted. An interrupted write has no commit marker, so readers still see
the previous snapshot. A table's marker lists the versions that make up its snapshot, so neither readers
nor writers need to replay its history. Each output assumes a single writer at a time.
"""

import json
import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank
from pyspark.sql.types import StructType

from tillwatch.sources import files
from tillwatch.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

VERSION_COLUMN = "stored_version"
COMMIT_MARKER_PREFIX = "_DONE-"
FULL_WRITE = "full"

# Tiered compaction: this many parts in one tier are merged into a single part in the next. This keeps the
# number of active directories small as batches accumulate, and rewrites each row only once per tier.
PARTS_PER_TIER = 8

# Per-process cache of the highest version number seen under each path.
_last_version_numbers: dict[str, int] = {}


class Version(NamedTuple):
    """A committed write."""

    number: int
    folder: str
    kind: str


@dataclass(frozen=True)
class VersionLog:
    """A commit log of numbered version directories under one path."""

    spark: SparkSession
    path: str

    def finished(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = files.find(
            self.spark, self.path, f"{VERSION_COLUMN}=*/{COMMIT_MARKER_PREFIX}*"
        )
        matches = (
            re.fullmatch(
                rf"(.*/{VERSION_COLUMN}=(\d+))/{COMMIT_MARKER_PREFIX}(.*)", marker
            )
            for marker in markers
        )
        return sorted(Version(int(match[2]), match[1], match[3]) for match in matches)

    def newest_first(self) -> Iterator[Version]:
        """Lazily yield the committed versions, newest first."""
        for number in range(self._last_number(), 0, -1):
            for marker in files.find(
                self.spark, self.folder(number), f"{COMMIT_MARKER_PREFIX}*"
            ):
                yield Version(
                    number,
                    self.folder(number),
                    marker.rpartition(f"/{COMMIT_MARKER_PREFIX}")[2],
                )

    def folder(self, number: int) -> str:
        """Return the directory path for a version number."""
        return f"{self.path}/{VERSION_COLUMN}={number}"

    @contextmanager
    def write(self, kind: str = FULL_WRITE, note: str = "") -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block succeeds."""
        folder = self.folder(self._last_number() + 1)
        yield folder
        files.write_text(self.spark, f"{folder}/{COMMIT_MARKER_PREFIX}{kind}", note)

    def note(self, version: Version) -> str:
        """Return the metadata stored in a version's commit marker."""
        return files.read_text(
            self.spark, f"{version.folder}/{COMMIT_MARKER_PREFIX}{version.kind}"
        )

    def _last_number(self) -> int:
        """Return the highest version number in use. Lists the path once, then probes forward from the cached number."""
        number = _last_version_numbers.get(self.path, 0)
        if not (number and files.exists(self.spark, self.folder(number))):
            folders = files.find(self.spark, self.path, f"{VERSION_COLUMN}=*")
            number = max(
                (int(folder.rpartition("=")[2]) for folder in folders), default=0
            )
        while files.exists(self.spark, self.folder(number + 1)):
            number += 1
        _last_version_numbers[self.path] = number
        return number


class _TableSnapshot(NamedTuple):
    """Table state after a commit: the schema, each part's version and tier, and the last micro-batch ID.

    A full write has no tier and is excluded from tiered compaction.
    """

    schema: StructType | None = None
    parts: Sequence[Sequence[int | None]] = ()
    last_batch: int | None = None


@dataclass(frozen=True)
class Table:
    """A Parquet table made up of its last full write and the incremental writes since.

    With a `key`, an incremental write is a merge-on-read upsert: it replaces all earlier rows with a matching key.
    Write cost depends only on the changed rows, not on the size of the table.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    @property
    def _versions(self) -> VersionLog:
        return VersionLog(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._state().parts)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows`, and return them as read back from storage."""
        return self._combine(
            self._write(rows, self._state()._replace(parts=()), tier=None)
        )

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append or upsert `rows`. Idempotent when the last micro-batch is retried."""
        snapshot = self._state()
        if batch_id is not None and batch_id == snapshot.last_batch:
            # A streaming query commits its state only when the batch is evaluated, so run it into a noop sink.
            rows.write.format("noop").mode("append").save()
            return
        while (
            len(latest_parts := snapshot.parts[-PARTS_PER_TIER:]) == PARTS_PER_TIER
            and latest_parts[0][1] == latest_parts[-1][1]
        ):
            merged_df = self._combine(snapshot._replace(parts=latest_parts))
            snapshot = self._write(
                merged_df,
                snapshot._replace(parts=snapshot.parts[:-PARTS_PER_TIER]),
                tier=latest_parts[0][1] + 1,
            )
        self._write(
            rows,
            snapshot if batch_id is None else snapshot._replace(last_batch=batch_id),
            tier=0,
        )

    def compact(self) -> DataFrame:
        """Compact the table into a single full write for faster reads. Stop the table's writer first."""
        return self.replace(self.read())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        snapshot = self._state()
        if not snapshot.parts:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._combine(snapshot)

    def read_before(self, batch_id: int, like: DataFrame) -> DataFrame:
        """Read the snapshot preceding `batch_id`, even on a retry. If there is none, return `like` with no rows."""
        snapshot = next(
            (
                snapshot
                for snapshot in self._states()
                if snapshot.last_batch != batch_id
            ),
            None,
        )
        return self._combine(snapshot) if snapshot else like.limit(0)

    def _state(self) -> _TableSnapshot:
        return next(self._states(), _TableSnapshot())

    def _states(self) -> Iterator[_TableSnapshot]:
        for version in self._versions.newest_first():
            metadata = json.loads(self._versions.note(version))
            parts = [*metadata["earlier_parts"], [version.number, metadata["tier"]]]
            yield _TableSnapshot(
                StructType.fromJson(metadata["schema"]), parts, metadata["last_batch"]
            )

    def _write(
        self, rows: DataFrame, base_snapshot: _TableSnapshot, tier: int | None
    ) -> _TableSnapshot:
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        schema = rows.schema.jsonValue()
        kind = FULL_WRITE if tier is None else "addition"
        metadata = {
            "schema": schema,
            "earlier_parts": base_snapshot.parts,
            "tier": tier,
            "last_batch": base_snapshot.last_batch,
        }
        with self._versions.write(kind, json.dumps(metadata)) as folder:
            rows.write.partitionBy(*self.partition_by).parquet(folder)
        return self._state()

    def _combine(self, snapshot: _TableSnapshot) -> DataFrame:
        schema, (base_version, *delta_versions) = snapshot.schema, (
            number for number, _ in snapshot.parts
        )
        if not (self.key and delta_versions):
            return self._scan([base_version, *delta_versions], schema).select(
                schema.names
            )
        changes_df = self._scan(delta_versions, schema)
        version_window = Window.partitionBy(*self.key).orderBy(desc(VERSION_COLUMN))
        latest_df = changes_df.withColumn("_age", rank().over(version_window)).filter(
            "_age = 1"
        )
        unchanged_df = self._scan([base_version], schema).join(
            changes_df, list(self.key), "left_anti"
        )
        return unchanged_df.select(schema.names).union(latest_df.select(schema.names))

    def _scan(self, version_numbers: list[int], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add(VERSION_COLUMN, "long")
        )
        return reader.option("basePath", self.path).parquet(
            *map(self._versions.folder, version_numbers)
        )


@dataclass(frozen=True)
class Outputs:
    """The root directory for a job's outputs."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, job: str) -> Self:
        """Return a store at `path`, or at a new path in the shared scratch directory if none is given."""
        store = cls(spark, path.rstrip("/") if path else new_scratch_path(spark, job))
        log.info("%s writes to %s", job, store.path)
        return store

    def under(self, name: str) -> Self:
        """Return a store rooted at a subdirectory, for one component of the job."""
        return type(self)(self.spark, f"{self.path}/{name}")

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> Table:
        """Return the named versioned table in this store."""
        return Table(self.spark, f"{self.path}/{name}", key, partition_by)

    def write_document(self, name: str, text: str) -> str:
        """Write a new version of a small text file, and return its path."""
        with VersionLog(
            self.spark, f"{self.path}/{name.partition('.')[0]}"
        ).write() as folder:
            files.write_text(self.spark, f"{folder}/{name}", text)
        return f"{folder}/{name}"
