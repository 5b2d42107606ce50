"""Followed files are read on all cores, into no more state partitions than they call for."""

from __future__ import annotations

from pyspark.sql import functions as F

from lulltrack.plans import streams
from lulltrack.sources.growing import tail_lines
from lulltrack.streaming import runner
from lulltrack.streaming.runner import (
    CATCH_UP,
    await_all,
    foreach_batch_writer,
    start_query,
)


def test_backlog_is_split_evenly_across_cores(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "feed").write_bytes(b"some words here\n" * 100_000)
    counts = []

    def count_rows_per_partition(batch_df, _):
        counts_df = batch_df.groupBy(F.spark_partition_id()).count()
        counts.extend(count for _, count in counts_df.collect())

    writer = foreach_batch_writer(
        tail_lines(spark, f"{tmp_path}/logs"), count_rows_per_partition
    )
    await_all(start_query(spark, writer, "lines", f"{tmp_path}/checkpoint", CATCH_UP))
    assert counts == [25_000] * 4


def test_state_partition_count_scales_with_input_size(spark, awkward_dir, monkeypatch):
    start_funcs = []
    monkeypatch.setattr(
        streams, "_run_while_files_grow", lambda *args: start_funcs.append(args[-1])
    )
    with runner._settings(spark, {runner.PARTITIONS_SETTING: 200}):
        streams.stream_followed_session_table(spark, awkward_dir)
        assert start_funcs[0].func.__self__.checkpoints.layout.partitions == 4
        assert runner.partitions_for_bytes(spark, 16 * 2**30) == 1_024
