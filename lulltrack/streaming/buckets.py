"""Store open sessions in Spark's state store as one Arrow table per hash bucket of keys.

Each call to a state function has about a millisecond of fixed overhead. To amortize it, the
function is called once per bucket per micro-batch and processes all of the bucket's keys together.
Each bucket has a single timer, set to the earliest deadline of its sessions.

The function's input rows are *spans*: a key's events pre-aggregated within their input task, so a
hot key produces few rows. ``heard_ms`` is the clock time at which a span was received.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lulltrack.defaults import IDLE_TIMEOUT_MS, LATENESS_MS
from lulltrack.functions.clock import interval, period_start
from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.operators.ticks import TickClock
from lulltrack.streaming.combine import (
    combine_batches,
    combine_within_partitions,
    combine_tables,
)

register_pickle_by_value(__name__)

SESSION_STATE_SCHEMA = (
    "id STRING, num_events BIGINT, start_ms BIGINT, end_ms BIGINT, deadline_ms BIGINT"
)
CHANGE_SCHEMA = "batch_id BIGINT, id STRING, change STRING, num_events BIGINT, start_ms BIGINT, end_ms BIGINT"

# One row per session updated by a micro-batch, as of ``clock_ms``. ``new_events`` counts the events
# the batch added. A session is new (``opened``), was already in state (``was_held``), or came from
# the initial state (neither flag). ``latest`` marks the key's most recent session in the batch,
# which is the one to upsert into the session table.
UPDATE_SCHEMA = (
    "id STRING, start_ms BIGINT, duration_ms BIGINT, num_events BIGINT, expired BOOLEAN, "
    "new_events BIGINT, opened BOOLEAN, was_held BOOLEAN, latest BOOLEAN, clock_ms BIGINT"
)

_STATE_SCHEMA = "sessions BINARY"
_NUMERIC_COLUMNS = ("num_events", "start_ms", "end_ms", "deadline_ms")
_SESSION_ARROW_SCHEMA = pa.schema(
    [("id", pa.string()), *[(name, pa.int64()) for name in _NUMERIC_COLUMNS]]
)
_SPAN_ARROW_SCHEMA = _SESSION_ARROW_SCHEMA.append(pa.field("heard_ms", pa.int64()))
_SPAN_AGGREGATIONS = {"num_events": "sum", "start_ms": "min", "end_ms": "max"}

# Sentinel ``heard_ms`` values that sort stored and initial-state sessions before any event.
_HELD, _HANDED = -(2**63), 1 - 2**63

# Limits how many spans are buffered before merging, and how many updates are converted to Python
# objects at a time.
_ROWS_PER_CHUNK = 10_000


def wall_clock_updates(
    events: DataFrame,
    buckets: int,
    idle_ms: int = IDLE_TIMEOUT_MS,
    moving_start: bool = False,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Return an ``UPDATE_SCHEMA`` stream of sessions that expire after ``idle_ms`` without data.

    For a session already in state, new data takes precedence over an overdue timer.
    ``initial_state`` is a ``SESSION_STATE_SCHEMA`` stream of sessions to import. An imported
    session that is already overdue expires before any events are applied.
    """
    if idle_ms <= 0:
        raise ValueError(f"the idle limit must be positive: {idle_ms}")
    spans = combine_within_partitions(
        _as_spans(events, F.lit(0)), ["id", "heard_ms"], **_SPAN_AGGREGATIONS
    )
    spans = _union_initial_state(spans, initial_state).withColumn(
        "time", F.timestamp_millis("end_ms")
    )
    # The watermark only exposes event time in the query progress; it does not drop any rows.
    spans = spans.withWatermark("time", interval(LATENESS_MS)).drop("time")
    update_state = partial(
        advance_on_wall_clock, idle_ms=idle_ms, moving_start=moving_start
    )
    grouped = spans.withColumn("bucket", _bucket_id(buckets)).groupBy("bucket")
    return grouped.applyInPandasWithState(
        update_state,
        UPDATE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.ProcessingTimeTimeout,
    )


def tick_clock_updates(
    events: DataFrame,
    buckets: int,
    clock: TickClock,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Return an ``UPDATE_SCHEMA`` stream of sessions that expire on ``arrived_ms`` ticks.

    Each input task sends its maximum tick to every bucket, so all buckets see the clock advance in
    the same batch. A row with a null ID is a heartbeat: it advances the clock but is not an event.
    """
    spans = _as_spans(events, period_start("arrived_ms", clock.tick_ms))
    spans = _union_initial_state(
        spans.mapInArrow(_combine_with_heartbeat, spans.schema.toNullable()),
        initial_state,
    )
    all_buckets = F.sequence(F.lit(0), F.lit(buckets - 1))
    target_buckets = F.when(F.isnull("id"), all_buckets).otherwise(
        F.array(_bucket_id(buckets))
    )
    wait_ms = clock.idle_ticks * clock.tick_ms
    update_state = partial(
        advance_on_ticks, wait_ms=wait_ms, moving_start=clock.moving_start
    )
    grouped = spans.withColumn("bucket", F.explode(target_buckets)).groupBy("bucket")
    return grouped.applyInPandasWithState(
        update_state,
        UPDATE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def unpack_sessions(buckets: DataFrame) -> DataFrame:
    """Deserialize each bucket's ``sessions`` into one ``SESSION_STATE_SCHEMA`` row per session."""

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialized in batch["sessions"]:
                yield from _deserialize_sessions(serialized.as_py()).to_batches()

    return buckets.select("sessions").mapInArrow(
        deserialize_batches, SESSION_STATE_SCHEMA
    )


def diff_state_versions(buckets: DataFrame) -> DataFrame:
    """Diff each bucket's state ``before`` and ``after`` a batch into ``CHANGE_SCHEMA`` rows."""

    def diff_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_id, *versions in zip(*batch.columns):
                before, after = (
                    _deserialize_sessions(serialized.as_py()) for serialized in versions
                )
                for change_type, sessions in _diff_sessions(before, after).items():
                    sessions = sessions.add_column(
                        0, "batch_id", pa.repeat(batch_id, len(sessions))
                    )
                    sessions = sessions.add_column(
                        2, "change", pa.repeat(change_type, len(sessions))
                    )
                    yield from sessions.drop_columns("deadline_ms").to_batches()

    return buckets.select("batch_id", "before", "after").mapInArrow(
        diff_batches, CHANGE_SCHEMA
    )


def advance_on_wall_clock(
    _: tuple[int],
    chunks: Iterable[pd.DataFrame],
    state: GroupState,
    idle_ms: int = IDLE_TIMEOUT_MS,
    moving_start: bool = False,
) -> Iterator[pd.DataFrame]:
    """Merge a bucket's spans into its sessions and expire those past their deadline."""
    now = state.getCurrentProcessingTimeMs()
    stored = _load_state(state)
    initial_state, spans = _read_bucket_input([] if state.hasTimedOut else chunks)
    spans = _with_columns(spans, heard_ms=now, deadline_ms=now + idle_ms)

    has_data = _id_in_mask(stored, spans)
    needs_update = has_data | (_get_deadlines(stored) < now)
    # Setting the deadline to now lets new data extend the session, which then resets its timer.
    to_update = _with_columns(
        stored, deadline_ms=np.where(has_data, now, _get_deadlines(stored))
    ).filter(needs_update)
    resets_timer = _id_in_mask(initial_state, spans) & (
        _get_deadlines(initial_state) > now
    )
    initial_state = _with_columns(
        initial_state,
        deadline_ms=np.where(resets_timer, now, _get_deadlines(initial_state)),
    )

    sessions = _merge_spans_into_sessions(
        [_with_columns(to_update, heard_ms=_HELD), initial_state, spans], moving_start
    )
    expired = _get_deadlines(sessions) < now
    if len(
        open_sessions := _save(
            state, stored.filter(~needs_update), sessions.filter(~expired)
        )
    ):
        state.setTimeoutDuration(max(1, int(_get_deadlines(open_sessions).min()) - now))
    yield from _updates(sessions, expired, now)


def advance_on_ticks(
    _: tuple[int],
    chunks: Iterable[pd.DataFrame],
    state: GroupState,
    wait_ms: int,
    moving_start: bool = False,
) -> Iterator[pd.DataFrame]:
    """Merge a bucket's spans from any number of ticks and expire sessions due by the last tick."""
    stored = _load_state(state)
    initial_state, spans = _read_bucket_input(chunks)
    now = int(spans["heard_ms"].to_numpy().max(initial=_HELD))
    spans = _with_columns(
        spans, deadline_ms=spans["heard_ms"].to_numpy() + wait_ms
    ).drop_null()

    needs_update = _id_in_mask(stored, spans) | (_get_deadlines(stored) <= now)
    sessions = _merge_spans_into_sessions(
        [
            _with_columns(stored.filter(needs_update), heard_ms=_HELD),
            initial_state,
            spans,
        ],
        moving_start,
    )
    if len(sessions):
        expired = _get_deadlines(sessions) <= now
        _save(state, stored.filter(~needs_update), sessions.filter(~expired))
        yield from _updates(sessions, expired, None if now == _HELD else now)


def _as_spans(events: DataFrame, received_ms: Column) -> DataFrame:
    return events.select(
        "id",
        received_ms.cast("bigint").alias("heard_ms"),
        F.lit(1).cast("bigint").alias("num_events"),
        F.col("event_ms").alias("start_ms"),
        F.col("event_ms").alias("end_ms"),
    )


def _union_initial_state(
    spans: DataFrame, initial_state: DataFrame | None
) -> DataFrame:
    # Integer columns must not contain nulls, or pandas would cast them to float.
    spans = spans.withColumn("deadline_ms", F.col("heard_ms"))
    if initial_state is None:
        return spans
    return spans.unionByName(initial_state.withColumn("heard_ms", F.lit(_HANDED)))


def _bucket_id(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def _combine_with_heartbeat(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's spans by key and tick, then emit a heartbeat with its maximum tick."""
    max_ticks = []
    for batch in filter(
        len, combine_batches(batches, ["id", "heard_ms"], _SPAN_AGGREGATIONS)
    ):
        max_ticks.append(pc.max(batch["heard_ms"]).as_py())
        yield batch.drop_null()
    if max_ticks:
        heartbeat = dict.fromkeys(_SPAN_AGGREGATIONS, 0) | {"heard_ms": max(max_ticks)}
        yield pa.RecordBatch.from_pylist([heartbeat], batch.schema)


def _merge_spans_into_sessions(
    span_tables: list[pa.Table], moving_start: bool
) -> pa.Table:
    """Sessionize spans. A span received after its key's deadline starts a new session."""
    spans = pa.concat_tables(span_tables).combine_chunks()
    keys = spans["id"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort(
        (spans["start_ms"].to_numpy(), spans["heard_ms"].to_numpy(), keys)
    )
    counts, starts, ends, deadlines, received_ms = (
        column.to_numpy()[order] for column in spans.columns[1:]
    )
    is_new_key = np.diff(keys[order], prepend=-1) != 0
    # A span with an old timestamp must not move its session's deadline earlier.
    deadlines = np.maximum(deadlines, deadlines[is_new_key][np.cumsum(is_new_key) - 1])
    offsets = np.flatnonzero(is_new_key | (received_ms > np.roll(deadlines, 1)))
    return pa.table(
        {
            "id": spans["id"].take(order[offsets]),
            "num_events": np.add.reduceat(counts, offsets),
            "start_ms": (
                np.minimum.reduceat(starts, offsets)
                if moving_start
                else starts[offsets]
            ),
            "end_ms": np.maximum.reduceat(ends, offsets),
            "deadline_ms": np.maximum.reduceat(deadlines, offsets),
            "new_events": np.add.reduceat(counts * (received_ms > _HANDED), offsets),
            "opened": received_ms[offsets] > _HANDED,
            "was_held": received_ms[offsets] == _HELD,
            "latest": np.roll(is_new_key[offsets], -1),
        }
    )


def _updates(
    sessions: pa.Table, expired: np.ndarray, now: int | None
) -> Iterator[pd.DataFrame]:
    for offset in range(0, len(sessions), _ROWS_PER_CHUNK):
        row_slice = slice(offset, offset + _ROWS_PER_CHUNK)
        columns = {
            name: sessions[name][row_slice].to_numpy() for name in sessions.column_names
        }
        columns["duration_ms"] = columns.pop("end_ms") - columns["start_ms"]
        del columns["deadline_ms"]
        yield pd.DataFrame(
            columns | {"expired": expired[row_slice], "clock_ms": now}, copy=False
        )


def _read_bucket_input(chunks: Iterable[pd.DataFrame]) -> tuple[pa.Table, pa.Table]:
    """Split a bucket's input into initial-state sessions and event spans.

    Spans with the same key and time are merged incrementally, so memory usage scales with the
    number of keys rather than the number of events.
    """
    tables = [_SPAN_ARROW_SCHEMA.empty_table()]
    buffered_rows = 0
    for chunk in chunks:
        tables.append(
            pa.table(
                [chunk[name].to_numpy() for name in _SPAN_ARROW_SCHEMA.names],
                schema=_SPAN_ARROW_SCHEMA,
            )
        )
        buffered_rows += len(chunk)
        if buffered_rows > max(_ROWS_PER_CHUNK, len(tables[0])):
            merged = combine_tables(
                tables, ["id", "heard_ms"], _SPAN_AGGREGATIONS | {"deadline_ms": "max"}
            )
            tables = [merged.select(_SPAN_ARROW_SCHEMA.names)]
            buffered_rows = 0
    rows = pa.concat_tables(tables)
    is_initial_state = rows["heard_ms"].to_numpy() == _HANDED
    return rows.filter(is_initial_state), rows.filter(~is_initial_state)


def _load_state(state: GroupState) -> pa.Table:
    return _deserialize_sessions(state.get[0] if state.exists else None)


def _deserialize_sessions(serialized: bytes | None) -> pa.Table:
    return (
        pa.ipc.open_stream(serialized).read_all()
        if serialized
        else _SESSION_ARROW_SCHEMA.empty_table()
    )


def _diff_sessions(before: pa.Table, after: pa.Table) -> dict[str, pa.Table]:
    was_open = _id_in_mask(after, before)
    matched_after = after.filter(was_open)
    matched_before = before.take(pc.index_in(matched_after["id"], before["id"]))
    changed_masks = [
        matched_before[name].to_numpy() != matched_after[name].to_numpy()
        for name in _SPAN_AGGREGATIONS
    ]
    return {
        "added": after.filter(~was_open),
        "changed": matched_after.filter(np.any(changed_masks, axis=0)),
        "removed": before.filter(~_id_in_mask(before, after)),
    }


def _save(state: GroupState, unchanged: pa.Table, updated: pa.Table) -> pa.Table:
    open_sessions = pa.concat_tables(
        [unchanged, updated.select(_SESSION_ARROW_SCHEMA.names)]
    ).combine_chunks()
    if len(open_sessions):
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, _SESSION_ARROW_SCHEMA) as writer:
            writer.write_table(open_sessions)
        state.update((buffer.getvalue().to_pybytes(),))
    elif state.exists:
        state.remove()
    return open_sessions


def _id_in_mask(sessions: pa.Table, others: pa.Table) -> np.ndarray:
    return (
        pc.is_in(sessions["id"], others["id"]).to_numpy()
        if len(sessions)
        else np.zeros(0, bool)
    )


def _get_deadlines(sessions: pa.Table) -> np.ndarray:
    return sessions["deadline_ms"].to_numpy()


def _with_columns(table: pa.Table, **column_values: np.ndarray | int) -> pa.Table:
    """Add or replace int64 columns, each given as an array or as a scalar for all rows."""
    new_columns = {
        name: np.full(len(table), value, np.int64)
        for name, value in column_values.items()
    }
    return pa.table(dict(zip(table.column_names, table.columns)) | new_columns)
