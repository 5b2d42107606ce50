"""Sessionization with the semantics of a micro-batch job that runs once per tick.

Sessions expire by *arrival time*, after a number of ticks without data, while their duration is
measured in event time. Event-time gaps never split a session, and late events are never dropped.
A session's start is fixed at the minimum event time in its first tick.

Events are pre-aggregated by key and tick before sorting, so even the hottest key has at most one
row per tick. The same operators handle backfills of stored events and, with open sessions carried
over as state, each micro-batch of the streaming job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lulltrack.defaults import IDLE_TIMEOUT_MS, TICK_MS
from lulltrack.functions.clock import period_index
from lulltrack.operators.ordered import with_global_scan, running_sum
from lulltrack.operators.sessions import (
    span_merge_aggregates,
    duration_column,
    assign_session_numbers,
    event_span_aggregates,
)

# Session state as of its last active tick. ``tick_events`` is the event count in that tick,
# ``opened`` is true if the session started in it, and ``expiry_tick`` is when the session expires
# if no more events arrive.
OPEN_SESSION_SCHEMA = (
    "id STRING, num_events BIGINT, start_ms BIGINT, end_ms BIGINT, "
    "tick BIGINT, tick_events BIGINT, opened BOOLEAN, expiry_tick BIGINT"
)

# A tick's offset within its block and an event time are packed into one bigint that sorts in that
# order. Taking the min of a struct is equivalent, but would force Spark to sort every event.
_MAX_BLOCK_TICKS = 64
_PACKING_BASE = 2**56


@dataclass(frozen=True)
class TickClock:
    """A clock that advances in discrete ticks. Timers fire strictly after their deadline.

    If ``moving_start`` is set, an out-of-order event in a later tick can move its session's start
    earlier.
    """

    tick_ms: int = TICK_MS
    idle_ms: int = IDLE_TIMEOUT_MS
    moving_start: bool = False

    def __post_init__(self) -> None:
        if self.tick_ms <= 0 or self.idle_ms <= 0:
            raise ValueError(f"a tick and an idle limit must be positive: {self}")

    @property
    def idle_ticks(self) -> int:
        """The number of consecutive idle ticks at which a session expires (19 by default)."""
        return self.idle_ms // self.tick_ms + 1

    def tick(self, time_ms: Column | str) -> Column:
        return period_index(time_ms, self.tick_ms)


def as_open_sessions(saved_sessions: DataFrame, clock: TickClock) -> DataFrame:
    """Convert saved ``id, num_events, start_ms, end_ms`` rows to ``OPEN_SESSION_SCHEMA``."""
    return saved_sessions.select(
        "id",
        F.col("num_events").cast("bigint"),
        "start_ms",
        "end_ms",
        F.lit(None).cast("bigint").alias("tick"),
        F.lit(0).cast("bigint").alias("tick_events"),
        F.lit(False).alias("opened"),
        (clock.tick("end_ms") + clock.idle_ticks).alias("expiry_tick"),
    )


def compute_running_sessions(
    events: DataFrame,
    clock: TickClock,
    open_sessions: DataFrame | None = None,
    first_tick: int | None = None,
    *,
    every_tick: bool = True,
) -> DataFrame:
    """Return the running session state per key and active tick, as in ``OPEN_SESSION_SCHEMA``.

    ``open_sessions`` is the carried-over state that precedes the events. Events that arrived
    before ``first_tick`` are assigned to that tick. Three flags are added: ``fresh`` if the row
    includes any of ``events``, ``final`` on a session's last row, and ``latest`` on a key's last
    row. ``openings`` is the key's running count of sessions, excluding carried-over ones.

    If ``every_tick`` is false, only each key's latest row is returned, with ``tick_events`` set to
    0. Ticks too close together to split a session are then merged before the shuffle.
    """
    block_ticks = 1 if every_tick else min(clock.idle_ticks + 1, _MAX_BLOCK_TICKS)
    blocks = _aggregate_tick_blocks(
        _build_tick_rows(events, clock, open_sessions, first_tick), block_ticks
    )

    key_window = Window.partitionBy("id").orderBy("first_tick")
    numbered_blocks = assign_session_numbers(
        blocks, F.col("expiry_tick"), at="first_tick"
    ).withColumns(
        {
            "next_opens": F.lead("opens").over(key_window),
            "openings": F.count_if(F.col("opens") & F.col("all_fresh")).over(
                key_window
            ),
        }
    )
    running_window = (
        Window.partitionBy("id", "session_no")
        .orderBy("first_tick")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    initial_start = F.first(F.coalesce("fixed_start_ms", "first_tick_start_ms"))
    session_start = F.min("start_ms") if clock.moving_start else initial_start
    is_new_session = F.col("opens") & F.col("fixed_start_ms").isNull()
    running_sessions = numbered_blocks.select(
        "id",
        F.sum("num_events").over(running_window).alias("num_events"),
        session_start.over(running_window).alias("start_ms"),
        F.max("end_ms").over(running_window).alias("end_ms"),
        "tick",
        (F.col("tick_events") if every_tick else F.lit(0)).alias("tick_events"),
        (is_new_session & (F.col("first_tick") == F.col("tick"))).alias("opened"),
        F.max("expiry_tick").over(running_window).alias("expiry_tick"),
        "fresh",
        F.coalesce("next_opens", F.lit(True)).alias("final"),
        F.col("next_opens").isNull().alias("latest"),
        "openings",
    )
    return running_sessions if every_tick else running_sessions.filter("latest")


def _build_tick_rows(
    events: DataFrame,
    clock: TickClock,
    open_sessions: DataFrame | None,
    first_tick: int | None,
) -> DataFrame:
    """Union events with open sessions, representing each event as a single-event session."""
    tick = clock.tick("arrived_ms")
    if first_tick is not None:
        tick = F.greatest(tick, F.lit(first_tick))
    event_rows = events.select(
        "id",
        F.lit(1).alias("num_events"),
        F.col("event_ms").alias("start_ms"),
        F.col("event_ms").alias("end_ms"),
        tick.alias("tick"),
        F.lit(1).alias("tick_events"),
        (tick + clock.idle_ticks).alias("expiry_tick"),
        F.lit(None).cast("bigint").alias("fixed_start_ms"),
        F.lit(True).alias("fresh"),
    )
    if open_sessions is None:
        return event_rows
    fixed_start = F.when(~F.col("opened"), F.col("start_ms"))
    open_sessions = open_sessions.withColumns(
        {"fixed_start_ms": fixed_start, "fresh": F.lit(False)}
    )
    # Keep the events on the left so the union runs in their SparkSession, where they may be observed.
    return event_rows.unionByName(open_sessions.drop("opened"))


def _aggregate_tick_blocks(tick_rows: DataFrame, block_ticks: int) -> DataFrame:
    """Aggregate by key and block of ticks, keeping the last ``tick`` and the first tick's start."""

    def pack_tick_offset(tick: Column) -> Column:
        return F.pmod(tick, F.lit(block_ticks)) * _PACKING_BASE

    first_tick_start = F.min(
        pack_tick_offset(F.col("tick")) + F.col("start_ms")
    ) - pack_tick_offset(F.min("tick"))
    return tick_rows.groupBy(
        "id", period_index("tick", block_ticks).alias("block")
    ).agg(
        *span_merge_aggregates(),
        F.min("tick").alias("first_tick"),
        first_tick_start.alias("first_tick_start_ms"),
        F.sum("tick_events").alias("tick_events"),
        F.min("fresh").alias("all_fresh"),
        *[
            F.max(name).alias(name)
            for name in ("tick", "expiry_tick", "fixed_start_ms", "fresh")
        ],
    )


def build_tick_updates(
    running_sessions: DataFrame, through: Column | int, after: int | None = None
) -> DataFrame:
    """Return the session updates for ticks in the range ``(after, through]``.

    Each key emits an update with its running totals in every tick with events. Each session also
    emits an update with ``expired`` set to true in the tick in which it expires.
    """
    expired_flags = F.when(F.col("final"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    is_expired = F.col("expired")
    updates = running_sessions.withColumn("expired", F.explode(expired_flags)).select(
        F.when(is_expired, F.col("expiry_tick")).otherwise(F.col("tick")).alias("tick"),
        "id",
        duration_column(),
        "num_events",
        "expired",
        F.when(is_expired, 0).otherwise(F.col("tick_events")).alias("tick_events"),
        (F.col("opened") & ~is_expired).alias("opened"),
    )
    is_due = F.col("tick") <= through
    return updates.filter(is_due if after is None else is_due & (F.col("tick") > after))


def get_latest_sessions(
    running_sessions: DataFrame, current_tick: Column | int
) -> DataFrame:
    """Return each key's latest session and whether it has expired as of ``current_tick``."""
    return running_sessions.filter("latest").select(
        "id",
        duration_column(),
        "num_events",
        (F.col("expiry_tick") <= current_tick).alias("expired"),
    )


def compute_tick_metrics(
    updates: DataFrame, initial_open_count: Column | int = 0
) -> DataFrame:
    """Count events, active keys, and opened, expired and open sessions per tick with updates."""
    tick_counts = updates.groupBy("tick").agg(
        F.sum("tick_events").alias("num_events"),
        F.count_if(~F.col("expired")).alias("active_keys"),
        F.count_if("opened").alias("sessions_opened"),
        F.count_if("expired").alias("sessions_expired"),
    )
    net_open_scan = running_sum(F.col("sessions_opened") - F.col("sessions_expired"))
    return with_global_scan(
        tick_counts, "tick", "open_sessions", net_open_scan
    ).withColumn("open_sessions", F.col("open_sessions") + initial_open_count)


def last_tick(events: DataFrame, clock: TickClock) -> Column:
    """Return the latest arrival tick in ``events`` as a scalar subquery."""
    return events.agg(F.max(clock.tick("arrived_ms"))).scalar()


def aggregate_incremental_totals(events: DataFrame, clock: TickClock) -> DataFrame:
    """Return per-key totals with no expiry and the start time fixed by the key's first tick.

    ``missed_ms`` is how much earlier the start would be if later ticks could update it.
    """
    tick_spans = events.groupBy("id", clock.tick("arrived_ms").alias("tick")).agg(
        *event_span_aggregates()
    )
    initial_start = F.min_by("start_ms", "tick")
    return tick_spans.groupBy("id").agg(
        F.count("*").alias("num_batches"),
        F.sum("num_events").alias("num_events"),
        initial_start.alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        (F.max("end_ms") - initial_start).alias("duration_ms"),
        (initial_start - F.min("start_ms")).alias("missed_ms"),
    )
