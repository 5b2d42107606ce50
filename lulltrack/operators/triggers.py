"""Sessionization and restart analysis based on a streaming job's recorded trigger times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lulltrack.defaults import IDLE_TIMEOUT_MS, TICK_MS
from lulltrack.functions.clock import epoch_ms, period_index
from lulltrack.operators.events import to_word_events
from lulltrack.operators.ordered import with_global_scan, suffix_min
from lulltrack.operators.sessions import (
    cell_index,
    assign_session_numbers,
    event_span_aggregates,
    aggregate_to_cells,
    aggregate_sessions,
)
from lulltrack.sources.workspace import materialize


def firings(trigger_log: DataFrame) -> DataFrame:
    """Project the trigger log to ``batch_id, run_id, fired_ms``."""
    return trigger_log.select(
        "batch_id", "run_id", epoch_ms(trigger_log, "fired_at").alias("fired_ms")
    )


def get_run_start_times(triggers: DataFrame) -> DataFrame:
    """Return the first trigger time of each run as ``run_id, restart_ms``."""
    return triggers.groupBy("run_id").agg(F.min("fired_ms").alias("restart_ms"))


def sessionize_on_triggers(
    lines: DataFrame, triggers: DataFrame, idle_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Sessionize the words in ``lines`` using a job's recorded trigger times.

    Each line is assigned to the first trigger at or after its arrival. A session times out at the
    first trigger more than ``idle_ms`` after its last batch with data. Data in that same trigger
    still extends the session, so a stalled job does not expire active sessions. ``expired_ms`` is
    null for open sessions.
    """
    arrival_ms = epoch_ms(lines, "arrived_at")
    earliest_expiry_times = triggers.select(F.col("fired_ms") + idle_ms + 1)
    lookup_times = lines.select(arrival_ms.alias("at_ms")).union(earliest_expiry_times)
    trigger_lookup = materialize(
        _build_trigger_lookup(triggers, lookup_times), "firings"
    )

    batched_lines = _with_next_trigger(
        lines, arrival_ms, trigger_lookup, "batch_ms"
    ).dropna(subset="batch_ms")
    cells = (
        to_word_events(batched_lines, keep=["batch_ms"])
        .groupBy("id", cell_index("batch_ms", idle_ms))
        .agg(
            *event_span_aggregates(),
            F.min("batch_ms").alias("first_batch_ms"),
            F.max("batch_ms").alias("last_batch_ms"),
        )
    )
    cells_with_expiry = _with_next_trigger(
        cells, F.col("last_batch_ms") + idle_ms + 1, trigger_lookup, "due_ms"
    )
    max_long = F.lit(2**63 - 1)
    numbered_cells = assign_session_numbers(
        cells_with_expiry, F.coalesce("due_ms", max_long), at="first_batch_ms"
    )
    return aggregate_sessions(
        numbered_cells, expired_ms=F.max_by("due_ms", "last_batch_ms")
    )


def _build_trigger_lookup(triggers: DataFrame, lookup_times: DataFrame) -> DataFrame:
    """Build a lookup of the triggers ``inside`` each time slot and the first one ``after`` it.

    The lookup covers every slot in ``lookup_times``, so finding the next trigger becomes an
    equi-join on the slot.
    """
    slot = period_index("fired_ms", TICK_MS)
    slot_entries = (
        lookup_times.dropna()
        .select(period_index("at_ms", TICK_MS).alias("slot"))
        .unionByName(
            triggers.select(slot.alias("slot"), F.col("fired_ms").alias("inside")), True
        )
        .unionByName(
            triggers.select((slot - 1).alias("slot"), F.col("fired_ms").alias("next")),
            True,
        )
    )
    slots = slot_entries.groupBy("slot").agg(
        F.collect_set("inside").alias("inside"), F.min("next").alias("next")
    )
    return with_global_scan(slots, "slot", "after", suffix_min("next")).drop("next")


def _with_next_trigger(
    df: DataFrame, time_ms: Column, trigger_lookup: DataFrame, output_col: str
) -> DataFrame:
    next_in_slot = F.array_min(F.filter("inside", lambda fired_ms: fired_ms >= time_ms))
    return (
        df.withColumn("slot", period_index(time_ms, TICK_MS))
        .join(trigger_lookup, "slot")
        .select(*df.columns, F.coalesce(next_in_slot, "after").alias(output_col))
    )


def compute_restart_losses(
    events: DataFrame, triggers: DataFrame, gap_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Compute what each restart would lose if the job did not restore its state.

    ``open_sessions`` counts the sessions open at the restart, ``cut_sessions`` counts those that
    continued after it, and ``forgotten_events`` counts the open sessions' events before it.
    """
    restarts = get_run_start_times(triggers).filter(
        F.col("run_id") > triggers.agg(F.min("run_id")).scalar()
    )

    # A session is open at a restart if its key has an event at most one gap earlier. That event
    # must be in the restart's cell or the previous one.
    restart_cell = cell_index("restart_ms", gap_ms)
    candidate_cells = restarts.withColumn(
        "cell", F.explode(F.array(restart_cell - 1, restart_cell))
    )
    pre_restart_activity = (
        events.select("id", "event_ms", cell_index("event_ms", gap_ms))
        .join(candidate_cells, "cell")
        .filter(F.col("event_ms") < F.col("restart_ms"))
        .groupBy("run_id", "restart_ms", "id", "cell")
        .agg(F.count("*").alias("in_cell"), F.max("event_ms").alias("last_ms"))
        .filter(F.col("last_ms") + gap_ms >= F.col("restart_ms"))
    )

    session_window = Window.partitionBy("id", "session_no")
    prior_event_count = F.sum("num_events").over(
        session_window.orderBy("cell")
    ) - F.col("num_events")
    cells = assign_session_numbers(
        aggregate_to_cells(events, gap_ms), F.col("end_ms") + gap_ms
    ).select(
        "id",
        "cell",
        prior_event_count.alias("before_cell"),
        F.max("end_ms").over(session_window).alias("session_end_ms"),
    )
    open_sessions = (
        cells.join(pre_restart_activity, ["id", "cell"])
        .groupBy("run_id", "id")
        .agg(
            F.max(F.col("before_cell") + F.col("in_cell")).alias("counted"),
            F.bool_or(F.col("session_end_ms") >= F.col("restart_ms")).alias("cut"),
        )
    )
    losses = open_sessions.groupBy("run_id").agg(
        F.count("*").alias("open_sessions"),
        F.count_if("cut").alias("cut_sessions"),
        F.sum("counted").alias("forgotten_events"),
    )
    return restarts.join(losses, "run_id", "left").fillna(0)
