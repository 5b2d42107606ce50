"""Load initial state into Spark's state store and migrate jobs between checkpoints.

Spark cannot change a checkpoint's number of state partitions, accepts no initial state from Python,
and fires no timers after a restart until input arrives. To work around this, each job also reads
its own inbox directory. Saved sessions are written there as initial state, and an empty file there
triggers a micro-batch.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lulltrack.operators.upsert import find_duplicate_keys
from lulltrack.sources.files import HadoopFileSystem
from lulltrack.sources.stored_table import StoredTable
from lulltrack.streaming.buckets import SESSION_STATE_SCHEMA
from lulltrack.streaming.runner import PARTITIONS_SETTING, default_partitions
from lulltrack.streaming.state_history import read_open_sessions

# Buckets are hash-partitioned; this many per partition keeps the partitions roughly balanced.
BUCKETS_PER_PARTITION = 16

_HANDOVER_SCHEMA = f"{SESSION_STATE_SCHEMA}, checkpoint STRING"

# Lets Spark prune a streaming source behind an always-false filter.
_PRUNE_FILTERS_SETTING = "spark.sql.optimizer.pruneFiltersCanPruneStreamingSubplan"


@dataclass(frozen=True)
class CheckpointLayout:
    """A checkpoint's name, its state partitioning, and whether it was migrated from another."""

    checkpoint: str
    partitions: int
    buckets: int
    took_over: bool = False


class CheckpointManager:
    """Manages the checkpoints of the job that writes ``table``. The newest one is active.

    ``partitions`` and ``buckets`` apply to the first checkpoint and are ignored once it exists.
    """

    def __init__(
        self,
        table: StoredTable,
        partitions: int | None = None,
        buckets: int | None = None,
    ) -> None:
        self._spark, self._table = table.spark, table
        self._files = HadoopFileSystem(table.spark, table.path)
        self._first = self._divided("checkpoint", partitions, buckets)

    @property
    def layout(self) -> CheckpointLayout:
        version = self._last_number(self._table.companion("layouts"))
        if version is None:
            return self._first
        layout_json = self._files.read_text(self._table.companion(f"layouts/{version}"))
        return CheckpointLayout(**json.loads(layout_json))

    @property
    def path(self) -> str:
        return self._table.companion(self.layout.checkpoint)

    @property
    def last_batch(self) -> int | None:
        """The ID of the last micro-batch committed to the active checkpoint."""
        return self._last_number(f"{self.path}/commits")

    @property
    def has_run(self) -> bool:
        return self._last_planned() is not None

    @property
    def must_skip(self) -> bool:
        """Whether the next micro-batch covers only input already processed before a migration."""
        return self.layout.took_over and self.last_batch is None

    def open_sessions(self) -> DataFrame:
        """Return the sessions in the state store, or the initial state if it is not loaded yet."""
        layout, last_batch = self.layout, self.last_batch
        if last_batch is None or (last_batch == 0 and layout.took_over):
            reader = self._spark.read.schema(_HANDOVER_SCHEMA).option(
                "recursiveFileLookup", True
            )
            return _filter_for_checkpoint(reader.parquet(self._inbox()), layout)
        return read_open_sessions(self._spark, self.path, last_batch)

    def prepare_start(self) -> DataFrame:
        """Persist the layout, trigger a batch on restart, and return the initial-state stream."""
        layout = self.layout
        if self._last_number(self._table.companion("layouts")) is None:
            self._publish(layout)
        if self.last_batch is not None:
            self._files.publish_text(f"{self._inbox()}/wake-{uuid.uuid4().hex}", "")
        reader = self._spark.readStream.schema(_HANDOVER_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return _filter_for_checkpoint(reader.parquet(self._inbox()), layout)

    def begin_with(self, sessions: DataFrame) -> None:
        """Set the initial state of a job that has not run yet, replacing any set previously."""
        if self.has_run:
            raise RuntimeError(
                "this job has already run; reset its table before restoring it"
            )
        sessions = sessions.to(StructType.fromDDL(SESSION_STATE_SCHEMA))
        incomplete_df = sessions.filter(
            " OR ".join(f"{name} IS NULL" for name in sessions.columns)
        )
        if (
            invalid_row := incomplete_df.select("id")
            .union(find_duplicate_keys(sessions))
            .first()
        ):
            raise ValueError(
                f"the saved session of {invalid_row.id!r} is incomplete or not the only one"
            )
        self._switch(replace(self.layout, checkpoint=_new_checkpoint_name()), sessions)

    def move(self, partitions: int, buckets: int | None = None) -> None:
        """Migrate a stopped job's sessions and source offsets to a new checkpoint.

        The switch happens atomically at the end, and the old checkpoint is left unchanged.
        """
        last_finished_batch = 0 if self.must_skip else self.last_batch
        layout = replace(
            self._divided(_new_checkpoint_name(), partitions, buckets),
            took_over=self.has_run,
        )
        sessions = self.open_sessions()
        if self._last_planned() != last_finished_batch:
            raise RuntimeError(
                "a micro-batch is unfinished; run the job until it has caught up"
            )
        if layout.took_over:
            self._copy_progress(last_finished_batch, layout)
        self._switch(layout, sessions)

    def _copy_progress(self, batch_id: int, layout: CheckpointLayout) -> None:
        """Copy the old checkpoint's offsets at ``batch_id`` to batch 0 of the new checkpoint.

        Spark sees that batch as uncommitted and runs it first, while the job filters out its events.
        """
        old_path = self.path
        new_path = self._table.companion(layout.checkpoint)
        version, metadata, *offsets = self._files.read_text(
            f"{old_path}/offsets/{batch_id}"
        ).split("\n")
        if version != "v1":
            raise RuntimeError(f"cannot take over from offsets in the format {version}")
        metadata = json.loads(metadata)
        metadata["conf"] |= {
            PARTITIONS_SETTING: str(layout.partitions),
            _PRUNE_FILTERS_SETTING: "true",
        }
        self._files.copy(f"{old_path}/sources", f"{new_path}/sources")
        offset_log_entry = "\n".join([version, json.dumps(metadata), *offsets])
        self._files.publish_text(f"{new_path}/offsets/0", offset_log_entry)

    def _switch(self, layout: CheckpointLayout, sessions: DataFrame) -> None:
        initial_state = sessions.withColumn("checkpoint", F.lit(layout.checkpoint))
        initial_state.write.parquet(f"{self._inbox()}/{layout.checkpoint}")
        self._publish(layout)

    def _divided(
        self, name: str, partitions: int | None, buckets: int | None
    ) -> CheckpointLayout:
        partitions = (
            default_partitions(self._spark) if partitions is None else partitions
        )
        buckets = partitions * BUCKETS_PER_PARTITION if buckets is None else buckets
        if min(partitions, buckets) < 1:
            raise ValueError("the state needs at least one partition and one bucket")
        return CheckpointLayout(name, partitions, buckets)

    def _publish(self, layout: CheckpointLayout) -> None:
        folder = self._table.companion("layouts")
        version = (self._last_number(folder) or 0) + 1
        self._files.publish_text(f"{folder}/{version}", json.dumps(asdict(layout)))

    def _inbox(self) -> str:
        folder = self._table.companion("handed")
        self._files.make_folder(folder)
        return folder

    def _last_planned(self) -> int | None:
        return self._last_number(f"{self.path}/offsets")

    def _last_number(self, folder: str) -> int | None:
        return max(
            map(int, filter(str.isdigit, self._files.names(folder))), default=None
        )


def _new_checkpoint_name() -> str:
    return f"checkpoint-{uuid.uuid4().hex}"


def _filter_for_checkpoint(
    initial_state: DataFrame, layout: CheckpointLayout
) -> DataFrame:
    return initial_state.filter(F.col("checkpoint") == layout.checkpoint).drop(
        "checkpoint"
    )
