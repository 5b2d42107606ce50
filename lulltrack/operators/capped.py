"""Length-capped sessions, for keys that never go idle.

Each split point in a long run of events (an uncapped session) depends on the previous one, so the
splits must be computed sequentially. That scan reads a bitmap of the run's event timestamps, one
bit per millisecond, instead of the events: at most 22 MB per day for the hottest key. Runs within
the cap skip the scan, and events are aggregated in parallel once the split points are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lulltrack.defaults import IDLE_TIMEOUT_MS
from lulltrack.functions.clock import period_index, period_start
from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.operators.sessions import (
    cell_index,
    assign_session_numbers,
    aggregate_to_cells,
    aggregate_sessions,
)
from lulltrack.sources.workspace import materialize

register_pickle_by_value(__name__)

_WORD_BITS = 64
_BLOCK_MS = 4_096 * _WORD_BITS


def sessionize_capped(
    events: DataFrame, max_length_ms: int, gap_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Sessionize events, also splitting at the first event over ``max_length_ms`` into a session.

    ``continued`` is true for sessions started by the length cap rather than an inactivity gap.
    """
    # A cell no wider than the maximum session length contains at most one split point.
    cell_width_ms = min(gap_ms, max_length_ms)
    deadline = F.col("end_ms") + gap_ms
    bucketed_events = events.select(
        "id", "event_ms", cell_index("event_ms", cell_width_ms)
    )

    run_window = Window.partitionBy("id", "session_no")
    run_start = F.min("start_ms").over(run_window)
    run_end = F.max("end_ms").over(run_window)
    long_run_cells = (
        assign_session_numbers(aggregate_to_cells(events, cell_width_ms), deadline)
        .withColumns({"run_start_ms": run_start, "run_length_ms": run_end - run_start})
        .where(F.col("run_length_ms") > max_length_ms)
        .select("id", "cell", "run_start_ms")
    )
    split_points = (
        _build_bitmaps(
            bucketed_events.join(
                materialize(long_run_cells, "long-runs"), ["id", "cell"]
            )
        )
        .repartition("id", "run_start_ms")
        .sortWithinPartitions("id", "end_ms")
        .mapInPandas(
            partial(_find_split_points, max_length_ms=max_length_ms),
            "id STRING, cut_ms BIGINT",
        )
        .withColumn("cell", cell_index("cut_ms", cell_width_ms))
    )

    is_at_or_after_split = F.coalesce(
        F.col("event_ms") >= F.col("cut_ms"), F.lit(False)
    ).alias("from_cut")
    events_with_splits = bucketed_events.join(
        materialize(split_points, "cuts"), ["id", "cell"], "left"
    )
    spans = aggregate_to_cells(
        events_with_splits, cell_width_ms, by=["id", is_at_or_after_split]
    )
    numbered_spans = assign_session_numbers(spans, deadline, forced=F.col("from_cut"))
    return aggregate_sessions(numbered_spans, continued=F.bool_or("from_cut"))


def _build_bitmaps(events: DataFrame) -> DataFrame:
    """Return one row per run and block, with the start time and bits of each non-zero word."""
    run_keys = ["id", "run_start_ms"]
    bit_mask = F.expr(f"shiftleft(1L, CAST(pmod(event_ms, {_WORD_BITS}) AS INT))")
    words = events.groupBy(
        *run_keys, period_start("event_ms", _WORD_BITS).alias("word_ms")
    ).agg(F.bit_or(bit_mask).alias("bits"), F.max("event_ms").alias("end_ms"))
    blocks = words.groupBy(*run_keys, period_index("word_ms", _BLOCK_MS)).agg(
        F.max("end_ms").alias("end_ms"),
        F.collect_list(F.struct("word_ms", "bits")).alias("words"),
    )
    return blocks.select(*run_keys, "end_ms", "words.word_ms", "words.bits")


def _find_split_points(
    chunks: Iterator[pd.DataFrame], max_length_ms: int
) -> Iterator[pd.DataFrame]:
    current_run, max_end_ms = None, 0
    for chunk in chunks:
        split_points = []
        for block in chunk.itertuples(index=False):
            if (block.id, block.run_start_ms) != current_run:
                current_run = (block.id, block.run_start_ms)
                max_end_ms = block.run_start_ms + max_length_ms
            while block.end_ms > max_end_ms:
                timestamps = _decode_bitmap_times(block.word_ms, block.bits)
                split_ms = timestamps[timestamps > max_end_ms].min()
                split_points.append((block.id, split_ms))
                max_end_ms = split_ms + max_length_ms
        if split_points:
            yield pd.DataFrame(split_points, columns=["id", "cut_ms"])


def _decode_bitmap_times(word_ms: np.ndarray, bits: np.ndarray) -> np.ndarray:
    offsets = np.arange(_WORD_BITS)
    return (word_ms[:, None] + offsets)[(bits[:, None] >> offsets) & 1 == 1]
