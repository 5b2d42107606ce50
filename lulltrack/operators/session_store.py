"""A persistent session table that incrementally merges new events, however late they arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lulltrack.defaults import IDLE_TIMEOUT_MS
from lulltrack.functions.clock import DAY_MS, to_epoch_ms, period_index, utc_date
from lulltrack.operators.sessions import (
    duration_column,
    assign_session_numbers,
    aggregate_to_cells,
    aggregate_sessions,
)
from lulltrack.sources.stored_table import BatchId, StoredTable
from lulltrack.sources.workspace import held

_SCHEMA = (
    "day BIGINT, id STRING, start_ms BIGINT, end_ms BIGINT, num_events BIGINT, "
    "first_load DATE, last_load DATE"
)

# Sessions are partitioned by day so that a load reads only the days it can affect. The few
# sessions that cross midnight go to this sentinel partition, which every load reads.
_MULTI_DAY_PARTITION = 2**31

# A load that can affect more days than this falls back to a full table scan.
_MAX_LISTED_DAYS = 1_000

_DAILY_WRITER = "daily-load"


class SessionStore:
    """A session table that always matches the result of sessionizing all loaded events at once."""

    def __init__(
        self, spark: SparkSession, path: str, gap_ms: int = IDLE_TIMEOUT_MS
    ) -> None:
        self.table = StoredTable.ensure(spark, path, _SCHEMA, ["day", "id", "start_ms"])
        self.gap_ms = gap_ms

    def sessions(self) -> DataFrame:
        """Return all sessions, with the earliest and latest arrival dates of their events."""
        return self.table.read().drop("day").select("*", duration_column())

    def load(self, events: DataFrame, batch_id: BatchId | None = None) -> None:
        """Upsert sessions from ``events``, inserting new ones and extending or merging others."""
        if self.table.has_applied(batch_id):
            return
        arrival_date = utc_date("arrived_ms")
        cells = aggregate_to_cells(
            events,
            self.gap_ms,
            first_load=F.min(arrival_date),
            last_load=F.max(arrival_date),
        )
        with held(cells.drop("cell")) as (cells, num_cells):
            if num_cells:
                candidate_sessions = self.table.read().filter(self._is_in_reach(cells))
                changes = self._changes(
                    candidate_sessions.join(cells, "id", "left_semi"), cells
                )
                self.table.upsert(
                    changes, batch_id, delete_where=F.col("replaced"), check_keys=False
                )

    def load_day(self, events: DataFrame, day: date) -> None:
        """Load the events that arrived on a UTC date, unless it or a later one has been loaded."""
        epoch_day = to_epoch_ms(day) // DAY_MS
        day_events = events.filter(period_index("arrived_ms", DAY_MS) == epoch_day)
        self.load(day_events, BatchId(_DAILY_WRITER, epoch_day))

    def _is_in_reach(self, cells: DataFrame) -> Column:
        first_day = period_index(F.col("start_ms") - self.gap_ms, DAY_MS)
        last_day = period_index(F.col("end_ms") + self.gap_ms, DAY_MS)
        affected_days = cells.select(
            F.explode(F.sequence(first_day, last_day))
        ).distinct()
        day_rows = affected_days.toDF("day").orderBy("day").take(_MAX_LISTED_DAYS + 1)
        if len(day_rows) > _MAX_LISTED_DAYS:
            return F.lit(True)
        return F.col("day").isin(*[day for (day,) in day_rows], _MULTI_DAY_PARTITION)

    def _changes(self, stored_sessions: DataFrame, cells: DataFrame) -> DataFrame:
        """Return the sessions to upsert and the superseded rows to delete, flagged ``replaced``."""
        spans = stored_sessions.unionByName(cells, allowMissingColumns=True)
        is_stored = F.col("day").isNotNull()
        merged_sessions = aggregate_sessions(
            assign_session_numbers(spans, F.col("end_ms") + self.gap_ms),
            first_load=F.min("first_load"),
            last_load=F.max("last_load"),
            touched=F.bool_or(~is_stored),
            absorbed=F.collect_list(F.when(is_stored, F.struct("day", "start_ms"))),
        ).filter("touched")
        session_key = F.struct(_partition_day().alias("day"), "start_ms")
        changes = merged_sessions.withColumn("own", session_key).withColumn(
            "row", F.explode(F.array_union(F.array("own"), "absorbed"))
        )
        return changes.drop("start_ms").select(
            "*", "row.*", (F.col("row") != F.col("own")).alias("replaced")
        )


def _partition_day() -> Column:
    first_day = period_index("start_ms", DAY_MS)
    last_day = period_index("end_ms", DAY_MS)
    return F.when(first_day == last_day, first_day).otherwise(_MULTI_DAY_PARTITION)
