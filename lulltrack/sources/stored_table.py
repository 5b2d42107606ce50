"""A plain Parquet table with upserts, for clusters without a table format that supports MERGE.

Every write goes to a new folder and then commits a small manifest that lists the table's folders,
oldest first. Readers use the latest manifest, so writes are atomic. The cost of a write depends
only on its own rows: newer folders override older ones at read time (merge-on-read), and
consecutive folders are compacted to keep their number low. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lulltrack.operators.upsert import get_latest_per_key, find_duplicate_keys
from lulltrack.sources.files import HadoopFileSystem

# Compaction is not worth the cost below this many folders.
MIN_FOLDERS_TO_COMPACT = 8

# Manifests are read right after being listed, so a short retention is safe and keeps listing fast.
_MANIFEST_RETENTION_S = 30

_VERSION, _DELETED = "_version", "_deleted"

# Per table, the files and folders created by this process and when each was superseded, if it was.
_MADE_HERE: dict[str, dict[str, float | None]] = {}


class BatchId(NamedTuple):
    """Identifies a write. Batch numbers increase per writer, so replays can be detected."""

    writer: str
    number: int


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. ``folders`` lists each folder's name and size in bytes."""

    schema: dict[str, Any]
    key: list[str]
    version: int = 0
    generation: str = field(default_factory=lambda: uuid.uuid4().hex)
    folders: list[tuple[str, int]] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A versioned Parquet table stored at ``path``.

    Writes select the table's columns from the input by name and ignore any others. A write is a
    no-op if its optional ``batch_id`` has already been applied.

    Superseded data written by this process is deleted after ``retention_s``, which should exceed
    the longest-running read. Data written by other processes is never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention_s: float = 3_600
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark, self.path)
        self._retention_s = retention_s
        self._superseded_at = _MADE_HERE.setdefault(
            self._files.qualified(self.path), {}
        )
        self._last_seen: _Manifest | None = None

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        retention_s: float = 3_600,
    ) -> StoredTable:
        """Open the table at ``path``, creating an empty one if it does not exist."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        table = cls(spark, path, retention_s)
        if table._newest_version() is None:
            table._publish(_Manifest(schema.toNullable().jsonValue(), list(key)))
        elif (table.schema.simpleString(), table.key) != (
            schema.simpleString(),
            list(key),
        ):
            raise ValueError(
                f"{path} holds {table.schema.simpleString()} keyed by {table.key}"
            )
        return table

    @classmethod
    def holding(
        cls, rows: DataFrame, path: str, key: Sequence[str] = ()
    ) -> StoredTable:
        """Open or create the table at ``path`` and overwrite it with ``rows``."""
        table = cls.ensure(rows.sparkSession, path, rows.schema, key)
        table.overwrite(rows)
        return table

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._current().schema)

    @property
    def key(self) -> list[str]:
        return self._current().key

    @property
    def notes(self) -> dict[str, Any]:
        """Small metadata values committed together with the rows, such as a clock."""
        return self._current().notes

    @property
    def generation(self) -> str:
        """An ID that changes when the table is reset."""
        return self._current().generation

    def companion(self, name: str) -> str:
        """Return a checkpoint or state path scoped to the table's current generation."""
        return f"{self.path}/companions/{self.generation}/{name}"

    def has_applied(self, batch_id: BatchId | None) -> bool:
        if batch_id is None:
            return False
        last_applied = self._current().applied.get(batch_id.writer)
        return last_applied is not None and batch_id.number <= last_applied

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not change the returned DataFrame."""
        manifest = self._current()
        merged_df = self._combine(manifest, manifest.folders)
        return merged_df.filter(~F.col(_DELETED)).drop(_VERSION, _DELETED)

    def reset(self) -> None:
        """Truncate the table, keeping its schema and abandoning its checkpoints and state."""
        manifest = self._current()
        self._publish(_Manifest(manifest.schema, manifest.key, manifest.version + 1))

    def overwrite(
        self,
        rows: DataFrame,
        batch_id: BatchId | None = None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Replace the table with ``rows``, which must have unique keys and may derive from it."""
        if not self.has_applied(batch_id):
            manifest = self._current()
            notes = manifest.notes if notes is None else notes
            self._add(
                replace(manifest, folders=[], notes=notes), rows, batch_id, F.lit(False)
            )

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append rows to a table that has no key."""
        if self.key:
            raise ValueError(f"{self.path} has a key; use upsert")
        if not self.has_applied(batch_id):
            self._add(self._current(), rows, batch_id, F.lit(False))

    def upsert(
        self,
        rows: DataFrame,
        batch_id: BatchId | None = None,
        *,
        delete_where: Column | None = None,
        check_keys: bool = True,
    ) -> None:
        """Update the stored rows that match ``rows`` by key, and insert the rest.

        Rows that satisfy ``delete_where`` delete their match instead. Duplicate keys raise a
        ``ValueError``; disable ``check_keys`` when the keys are known to be unique.
        """
        manifest = self._current()
        if not manifest.key:
            raise ValueError(f"{self.path} has no key; use append")
        if self.has_applied(batch_id):
            return
        if check_keys and (
            duplicate_key := find_duplicate_keys(rows, manifest.key).first()
        ):
            raise ValueError(f"several rows have the key {duplicate_key.asDict()}")
        is_deleted = (
            F.lit(False)
            if delete_where is None
            else F.coalesce(delete_where, F.lit(False))
        )
        self._add(manifest, rows, batch_id, is_deleted)

    def compact(self) -> None:
        """Compact the table into a single folder, which is the fastest layout to read."""
        manifest = self._current()
        if len(manifest.folders) > 1:
            self._rewrite_last(manifest, len(manifest.folders))

    def purge(self) -> list[str]:
        """Immediately delete superseded data written by this process, even if it is being read.

        Returns the superseded folders written by other processes, which are not deleted.
        """
        manifest = self._current()
        active_folders = {folder for folder, _ in manifest.folders}
        for name in (
            self._superseded_at.keys()
            - active_folders
            - {_manifest_name(manifest.version)}
        ):
            self._files.remove(f"{self.path}/{name}")
            del self._superseded_at[name]
        existing_folders = {
            f"data/{name}" for name in self._files.names(f"{self.path}/data")
        }
        return [
            f"{self.path}/{name}" for name in sorted(existing_folders - active_folders)
        ]

    def _add(
        self,
        manifest: _Manifest,
        rows: DataFrame,
        batch_id: BatchId | None,
        is_deleted: Column,
    ) -> None:
        version = manifest.version + 1
        schema = StructType.fromJson(manifest.schema)
        versioned_df = rows.select(
            *[F.col(column.name).cast(column.dataType) for column in schema],
            F.lit(version).cast("bigint").alias(_VERSION),
            is_deleted.alias(_DELETED),
        )
        manifest = replace(
            manifest,
            version=version,
            folders=[*manifest.folders, self._write(versioned_df, manifest.key)],
            applied=manifest.applied | dict([batch_id] if batch_id else []),
        )
        self._publish(manifest)
        if num_folders := count_folders_to_compact(
            [size for _, size in manifest.folders]
        ):
            self._rewrite_last(manifest, num_folders)

    def _rewrite_last(self, manifest: _Manifest, num_folders: int) -> None:
        older_folders = manifest.folders[:-num_folders]
        newer_folders = manifest.folders[-num_folders:]
        merged_df = self._combine(manifest, newer_folders)
        if not older_folders:
            merged_df = merged_df.filter(~F.col(_DELETED))
        folders = [*older_folders, self._write(merged_df, manifest.key)]
        self._publish(replace(manifest, version=manifest.version + 1, folders=folders))

    def _combine(
        self, manifest: _Manifest, folders: list[tuple[str, int]]
    ) -> DataFrame:
        """Merge consecutive folders, keeping the latest row for each key."""
        schema = (
            StructType.fromJson(manifest.schema)
            .add(_VERSION, "long")
            .add(_DELETED, "boolean")
        )
        paths = [f"{self.path}/{name}" for name, _ in folders]
        reader = self.spark.read.schema(schema)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        if len(paths) == 1 or not manifest.key:
            return reader.parquet(*paths)
        # The oldest folder is usually the largest. The anti join avoids shuffling it as long as
        # the other folders are small enough to broadcast.
        changes_df = reader.parquet(*paths[1:])
        unchanged_df = reader.parquet(paths[0]).join(
            changes_df, manifest.key, "left_anti"
        )
        if len(paths) > 2:
            changes_df = get_latest_per_key(changes_df, _VERSION, manifest.key)
        return changes_df.unionByName(unchanged_df).select(*schema.names)

    def _write(self, rows: DataFrame, key: list[str]) -> tuple[str, int]:
        name = f"data/{uuid.uuid4().hex}"
        # Sorting enables Parquet data skipping for filters on the leading key column.
        rows = rows.sortWithinPartitions(*key) if key else rows
        rows.write.parquet(f"{self.path}/{name}")
        self._superseded_at[name] = None
        return name, self._files.size(f"{self.path}/{name}")

    def _newest_version(self) -> int | None:
        names = self._files.names(f"{self.path}/versions")
        versions = [
            int(name.removesuffix(".json")) for name in names if name[0].isdigit()
        ]
        return max(versions, default=None)

    def _current(self) -> _Manifest:
        version = self._newest_version()
        if version is None:
            raise FileNotFoundError(f"there is no stored table at {self.path}")
        if self._last_seen is None or self._last_seen.version != version:
            manifest_json = self._files.read_text(
                f"{self.path}/{_manifest_name(version)}"
            )
            self._last_seen = _Manifest(**json.loads(manifest_json))
        return self._last_seen

    def _publish(self, manifest: _Manifest) -> None:
        name = _manifest_name(manifest.version)
        self._files.publish_text(f"{self.path}/{name}", json.dumps(asdict(manifest)))
        self._last_seen = manifest
        self._superseded_at[name] = None
        self._remove_superseded({name, *(folder for folder, _ in manifest.folders)})

    def _remove_superseded(self, active_paths: set[str]) -> None:
        now = time.monotonic()
        for name in self._superseded_at.keys() - active_paths:
            superseded_at = self._superseded_at[name] = self._superseded_at[name] or now
            is_data = name.startswith("data/")
            if now - superseded_at >= (
                self._retention_s if is_data else _MANIFEST_RETENTION_S
            ):
                self._files.remove(f"{self.path}/{name}")
                del self._superseded_at[name]


def _manifest_name(version: int) -> str:
    return f"versions/{version:012d}.json"


def count_folders_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the newest folders to compact, given all sizes from oldest to newest.

    A folder is compacted only once the newer folders together are at least as large. Small changes
    therefore do not rewrite a large table, and the folder count is logarithmic in the table size.
    """
    for start in range(len(sizes) - MIN_FOLDERS_TO_COMPACT + 1):
        if sizes[start] <= sum(sizes[start + 1 :]):
            return len(sizes) - start
    return 0
