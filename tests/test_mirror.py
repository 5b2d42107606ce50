from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from lulltrack.cli import main
from lulltrack.functions.clock import DAY_MS
from lulltrack.streaming.arrival_clock import ArrivalClockJob
from lulltrack.streaming.runner import CATCH_UP, await_all
from lulltrack.streaming.sinks import create_catalog_mirror, session_table
from lulltrack.streaming.wall_clock import WallClockJob
from tests.support import (
    DELIVERED_EVENT_SCHEMA,
    SESSION_ROW_SCHEMA,
    FileStreamSource,
    to_multiset,
    crash,
    make_df,
)


@pytest.mark.parametrize(
    ("kind", "options"), [(ArrivalClockJob, {}), (WallClockJob, {"idle_ms": DAY_MS})]
)
def test_failed_batch_is_replayed_to_mirror_after_restart(
    spark, tmp_path, kind, options
):
    inbox = FileStreamSource(spark, tmp_path / "inbox", DELIVERED_EVENT_SCHEMA)
    mirrored_rows = {}

    def upsert_to_mirror(sessions_df, _):
        mirrored_rows.update({row.id: row for row in sessions_df.collect()})

    def run_job(mirror, events):
        job = kind(spark, f"{tmp_path}/table", mirror=mirror, **options)
        await_all(job.start(inbox.deliver(events), CATCH_UP))
        return job.table.read()

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_job(crash, [("a", 0, 0), ("b", 1, 1)])
    table_df = run_job(upsert_to_mirror, [("a", 7, 7)])
    assert (
        to_multiset(mirrored_rows.values())
        == to_multiset(table_df)
        == to_multiset([("a", 7, 2, False), ("b", 0, 1, False)])
    )


def test_catalog_mirror_is_seeded_from_stored_rows_and_refilled_after_reset(
    spark, tmp_path
):
    table = session_table(spark, f"{tmp_path}/table")
    rows = [("a", 5, 2, True)]
    table.overwrite(make_df(spark, rows, SESSION_ROW_SCHEMA))
    create_catalog_mirror(table, "mirrored")
    table.reset()
    create_catalog_mirror(table, "mirrored")
    assert to_multiset(spark.table("mirrored")) == to_multiset(rows)
    create_catalog_mirror(table, "mirrored", refill=True)
    assert spark.table("mirrored").isEmpty()


def test_tracking_fails_if_catalog_table_does_not_support_merge(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "lines").write_text("a b")
    output_args = ["--table", f"{tmp_path}/table", "--merge-into", "plain_mirror"]
    with pytest.raises(
        StreamingQueryException, match="does not support MERGE INTO TABLE"
    ):
        main(
            ["track", "--text", f"{tmp_path}/inbox", *output_args, "--until-caught-up"]
        )
