"""Test that map-side aggregation uses bounded memory regardless of a task's row count."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lulltrack.streaming.combine import combine_batches

BATCH_ROWS = 10_000


def test_distinct_rows_are_flushed_to_keep_buffer_bounded():
    rows_in = rows_out = peak_buffered = 0

    def generate_batches():
        nonlocal rows_in
        for _ in range(100):
            ids = np.arange(rows_in, rows_in + BATCH_ROWS)
            rows_in += BATCH_ROWS
            yield pa.record_batch(
                {"event_id": ids, "event_time": ids, "arrived_at": ids}
            )

    for batch in combine_batches(
        generate_batches(), ["event_id", "event_time"], {"arrived_at": "min"}
    ):
        peak_buffered = max(peak_buffered, rows_in - rows_out)
        rows_out += len(batch)
    assert rows_out == 100 * BATCH_ROWS
    assert peak_buffered <= 10 * BATCH_ROWS


def test_low_cardinality_batches_aggregate_to_one_row_per_key():
    schema = pa.schema(
        [pa.field(name, pa.int64(), nullable=False) for name in ("id", "n")]
    )
    batch = pa.record_batch(
        [np.arange(BATCH_ROWS) % 2, np.ones(BATCH_ROWS, np.int64)], schema
    )
    combined = pa.Table.from_batches(
        combine_batches(iter([batch] * 500), ["id"], {"n": "sum"})
    )
    assert combined.to_pydict() == {"id": [0, 1], "n": [250 * BATCH_ROWS] * 2}
