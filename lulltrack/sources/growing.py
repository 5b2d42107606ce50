"""A streaming source that tails text files that are still being written, such as logs.

The source offset records how far each file has been scanned. Files are identified by a checksum of
their leading bytes as well as by name, so a renamed file keeps its position and a new file that
reuses the name starts at byte 0. Both the driver and the executors open files through PyArrow.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from lulltrack.defaults import BATCH_BYTES
from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.sources.line_ranges import read_lines_in_range

register_pickle_by_value(__name__)

TAILED_LINE_SCHEMA = (
    "file STRING, byte_offset BIGINT, line STRING, arrived_at TIMESTAMP"
)
TASK_BYTES = 32 * 2**20

# Partitions smaller than this are not worth the task startup overhead.
_MIN_TASK_BYTES = 256 * 2**10
_HEAD_BYTES = 1_024


class FileHead(NamedTuple):
    """A file's size and leading bytes."""

    size: int
    content: bytes

    @classmethod
    def of(cls, file: pa.NativeFile) -> FileHead:
        size = file.size()
        return cls(size, file.read_at(min(size, _HEAD_BYTES), 0))

    def checksum(self, position: int) -> int:
        return zlib.crc32(self.content[:position])


class FileScanState(NamedTuple):
    """A file's last known name, scan position and checksum of the leading bytes scanned so far."""

    name: str
    position: int
    checksum: int

    def could_be(self, head: FileHead) -> bool:
        return (
            head.size >= self.position and head.checksum(self.position) == self.checksum
        )


class TailOffset(NamedTuple):
    """The scan state of each file after ``step`` micro-batches, keyed by a stable file key."""

    step: int
    files: dict[str, FileScanState]

    @classmethod
    def of(cls, offset_dict: dict) -> TailOffset:
        return cls(
            offset_dict["step"],
            {key: FileScanState(*state) for key, state in offset_dict["files"].items()},
        )

    def position(self, key: str) -> int:
        return self.files[key].position if key in self.files else 0

    def advanced(self, heads: dict[str, FileHead], budget: int) -> TailOffset:
        """Return the next offset, splitting ``budget`` bytes evenly across files.

        Quota left unused by files with small backlogs is redistributed to those with larger ones.
        """
        names = self.located(heads)
        names |= {f"{self.step}/{name}": name for name in heads.keys() - names.values()}
        backlogs = sorted(
            (heads[names[key]].size - self.position(key), key) for key in names
        )
        files = {}
        for index, (backlog, key) in enumerate(backlogs):
            allocated_bytes = min(backlog, -(-budget // (len(backlogs) - index)))
            budget -= allocated_bytes
            if position := self.position(key) + allocated_bytes:
                files[key] = FileScanState(
                    names[key], position, heads[names[key]].checksum(position)
                )
        return self if files == self.files else TailOffset(self.step + 1, files)

    def located(self, heads: dict[str, FileHead]) -> dict[str, str]:
        """Map the key of each tracked file that still exists to its current name."""
        names = {
            key: state.name
            for key, state in self.files.items()
            if state.name in heads and state.could_be(heads[state.name])
        }
        unmatched_names = heads.keys() - names.values()
        for key in sorted(
            self.files.keys() - names.keys(), key=self.position, reverse=True
        ):
            if candidates := [
                name
                for name in unmatched_names
                if self.files[key].could_be(heads[name])
            ]:
                names[key] = min(candidates)
                unmatched_names.remove(names[key])
        return names


def tail_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    batch_bytes: int = BATCH_BYTES,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Stream existing and newly appended lines from a directory's files as ``TAILED_LINE_SCHEMA``.

    Lines end with LF, CRLF or a lone CR; a trailing partial line is not emitted until it is
    terminated. All other content is preserved, including a leading BOM (U+FEFF), except that
    invalid UTF-8 is replaced with U+FFFD. ``arrived_at`` is the read time, so a line that is
    re-read after a failure gets a new timestamp.

    Each micro-batch advances by at most ``batch_bytes``, split evenly across files with a backlog.
    Spark cannot determine where this input ends, so a catch-up trigger runs only one micro-batch.
    Each micro-batch is spread across all cores, in tasks of at most ``task_bytes``.

    File names must match ``pattern`` and not start with a dot or an underscore. If a log is rotated
    to another matching name, the remainder is read under that name and the replacement file is read
    from the start. A truncated and rewritten file is also read from the start, unless it has
    already reached the previous scan position and has the same first kilobyte.
    """
    if min(batch_bytes, task_bytes) < 1:
        raise ValueError("a micro-batch and a task must be allowed at least one byte")
    spark.dataSource.register(TailDataSource)
    reader = spark.readStream.format(TailDataSource.name()).options(
        folder=to_absolute_path(folder),
        pattern=pattern,
        batch_bytes=batch_bytes,
        task_bytes=task_bytes,
    )
    reader = reader.option("cores", spark.sparkContext.defaultParallelism)
    return reader.load().select(
        "file",
        "byte_offset",
        F.make_valid_utf8(F.col("line").cast("string")).alias("line"),
        F.timestamp_micros("read_us").alias("arrived_at"),
    )


def to_absolute_path(path: str) -> str:
    return path if urlsplit(path).scheme else os.path.abspath(path)


def open_filesystem(path: str) -> fs.FileSystem:
    """Return a file system rooted at a URI or an absolute local path."""
    base_fs, root = fs.FileSystem.from_uri(path)
    return fs.SubTreeFileSystem(root, base_fs)


def list_visible_files(
    folder: fs.FileSystem, pattern: str = "*"
) -> dict[str, fs.FileInfo]:
    """Return non-hidden files matching ``pattern``, keyed by name. The directory need not exist."""
    entries = folder.get_file_info(fs.FileSelector("", allow_not_found=True))
    visible_files = [
        entry for entry in entries if entry.is_file and entry.base_name[0] not in "._"
    ]
    return {
        file.base_name: file
        for file in visible_files
        if fnmatchcase(file.base_name, pattern)
    }


class TailDataSource(DataSource):
    """The data source used by ``tail_lines``."""

    @classmethod
    def name(cls) -> str:
        return "followed_files"

    def schema(self) -> str:
        return "file STRING, byte_offset BIGINT, line BINARY, read_us BIGINT"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _TailStreamReader(dict(self.options))


@dataclass
class _ByteRangePartition(InputPartition):
    """The byte ranges read by one task, as (file state, start, stop) tuples."""

    value: list[tuple[FileScanState, int, int]]


class _TailStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]) -> None:
        self._folder = options["folder"]
        self._pattern = options["pattern"]
        self._batch_bytes = int(options["batch_bytes"])
        self._task_bytes = int(options["task_bytes"])
        self._cores = int(options["cores"])
        self._reached = TailOffset(0, {})
        # Cache by (name, size, mtime) to avoid reopening unchanged files on every trigger.
        self._heads: dict[tuple[str, int, int], FileHead] = {}

    def initialOffset(self) -> dict:
        return TailOffset(0, {})._asdict()

    def latestOffset(self) -> dict:
        current_offset = self._reached
        heads = self._look()
        if len(current_offset.located(heads)) < len(current_offset.files):
            # List again: a file that appears to be missing may have been renamed mid-listing.
            heads = self._look()
        return current_offset.advanced(heads, self._batch_bytes)._asdict()

    def partitions(self, start: dict, end: dict) -> list[_ByteRangePartition]:
        """Plan equal-sized partitions, splitting large files and combining small ones.

        After a restart, Spark calls this before ``latestOffset``, which restores the current offset.
        """
        start_offset, self._reached = TailOffset.of(start), TailOffset.of(end)
        total_bytes = sum(
            self._reached.position(key) - start_offset.position(key)
            for key in end["files"]
        )
        partition_bytes = min(
            self._task_bytes, max(_MIN_TASK_BYTES, -(-total_bytes // self._cores))
        )
        partitions = [_ByteRangePartition([])]
        remaining_bytes = partition_bytes
        for key, state in self._reached.files.items():
            range_start = start_offset.position(key)
            while range_start < state.position:
                if not remaining_bytes:
                    partitions.append(_ByteRangePartition([]))
                    remaining_bytes = partition_bytes
                range_stop = min(state.position, range_start + remaining_bytes)
                partitions[-1].value.append((state, range_start, range_stop))
                range_start, remaining_bytes = range_stop, remaining_bytes - (
                    range_stop - range_start
                )
        return partitions

    def read(self, partition: _ByteRangePartition) -> Iterator[pa.RecordBatch]:
        filesystem = open_filesystem(self._folder)
        for state, start, stop in partition.value:
            with self._open(filesystem, state) as file:
                for batch in read_lines_in_range(file, start, stop):
                    yield batch.add_column(0, "file", pa.repeat(state.name, len(batch)))

    def _look(self) -> dict[str, FileHead]:
        filesystem, cached_heads, self._heads = (
            open_filesystem(self._folder),
            self._heads,
            {},
        )
        for name, entry in list_visible_files(filesystem, self._pattern).items():
            if (cache_key := (name, entry.size, entry.mtime_ns)) in cached_heads:
                self._heads[cache_key] = cached_heads[cache_key]
            else:
                with suppress(FileNotFoundError), filesystem.open_input_file(
                    name
                ) as file:
                    self._heads[cache_key] = FileHead.of(file)
        return {name: head for (name, *_), head in self._heads.items()}

    def _open(self, filesystem: fs.FileSystem, state: FileScanState) -> pa.NativeFile:
        """Open a file, even if it has been renamed since its micro-batch was planned."""

        def iter_candidate_names() -> Iterator[str]:
            yield state.name
            yield from list_visible_files(filesystem, self._pattern)

        for name in iter_candidate_names():
            with suppress(FileNotFoundError):
                file = filesystem.open_input_file(name)
                if state.could_be(FileHead.of(file)):
                    return file
                file.close()
        raise FileNotFoundError(
            f"{state.name} was removed or rewritten before it could be read"
        )
