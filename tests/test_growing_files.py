from __future__ import annotations

import json
import re
import time
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lulltrack.plans import streams, streams_sql
from lulltrack.sources import line_ranges
from lulltrack.sources.growing import FileHead, TailOffset
from lulltrack.sources.line_ranges import read_lines_in_range
from lulltrack.sources.lines import write_text_files, stream_text_file_lines
from lulltrack.streaming.runner import (
    CATCH_UP,
    RunOptions,
    await_all,
    foreach_batch_writer,
    start_query,
)
from lulltrack.streaming.spool import LineSpool
from tests.support import to_multiset, delete_last_commit, make_df, run_duckdb_query

BOM = "\N{BYTE ORDER MARK}"


def reference_lines(content: bytes) -> list[tuple[int, bytes]]:
    return [
        (line.start(), line[1])
        for line in re.finditer(rb"([^\r\n]*)(?:\r\n|\n|\r)", content)
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.text(f"\r\nab\xe9{BOM}", max_size=30).map(str.encode),
    st.sets(st.integers(0, 60)),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_file_can_be_split_at_any_byte_offset(
    content, splits, fetch_bytes, stamp_bytes
):
    actual = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(line_ranges, "_FETCH_BYTES", fetch_bytes)
        patch.setattr(line_ranges, "_STAMP_BYTES", stamp_bytes)
        for start, stop in pairwise(
            sorted({0, *(min(split, len(content)) for split in splits), len(content)})
        ):
            for batch in read_lines_in_range(
                pa.BufferReader(content[:stop]), start, stop
            ):
                actual += zip(
                    batch["byte_offset"].to_pylist(), batch["line"].to_pylist()
                )
    assert actual == reference_lines(content)


def test_lines_within_task_are_timestamped_at_read_time():
    start_us = time.time_ns() // 1_000
    content = b"a line\n" * 500_000
    lines = pa.Table.from_batches(
        read_lines_in_range(pa.BufferReader(content), 0, len(content))
    )
    timestamps = lines["read_us"].to_pylist()
    assert (
        start_us <= timestamps[0]
        and timestamps == sorted(timestamps)
        and len(set(timestamps)) > 100
    )


def advanced(offset: TailOffset, budget: int = 1_000, **files: bytes) -> TailOffset:
    return offset.advanced(
        {name: FileHead(len(content), content) for name, content in files.items()},
        budget,
    )


def ranges(before: TailOffset, after: TailOffset) -> dict[str, tuple[int, int]]:
    return {
        file.name: (before.position(key), file.position)
        for key, file in after.files.items()
    }


def test_micro_batch_byte_budget_is_split_evenly_across_files():
    before = advanced(
        TailOffset(0, {}), done=b"d" * 5, short=b"s" * 10, long=b"l" * 100, gone=b"g"
    )
    after = advanced(
        before, 102, done=b"d" * 5, short=b"s" * 12, long=b"l" * 900, new=b"n" * 500
    )
    expected = {"done": (5, 5), "short": (10, 12), "long": (100, 150), "new": (0, 50)}
    assert ranges(before, after) == expected


def test_files_are_fingerprinted_by_leading_bytes():
    files = {
        "log": b"monday",
        "old": b"sunday",
        "twin": b"monday",
        "cut": b"long text",
        "new": b"",
    }
    before = advanced(TailOffset(0, {}), **files)
    assert advanced(before, **files) == before
    after = advanced(
        before, log=b"tuesday", old=b"monday 2", twin=b"monday", cut=b"long"
    )
    assert ranges(before, after) == {
        "log": (0, 7),
        "old": (6, 8),
        "twin": (6, 6),
        "cut": (0, 4),
    }


def test_appended_lines_are_stored_exactly_once_in_bounded_batches_across_restarts(
    spark, tmp_path
):
    log_dir = tmp_path / "logs"
    spool = LineSpool(spark, f"{tmp_path}/spool")
    log_dir.mkdir()

    def append_and_run(**appended: bytes) -> None:
        for name, content in appended.items():
            with open(log_dir / name, "ab") as file:
                file.write(content)
        options = {"batch_bytes": 16, "task_bytes": 7, "pattern": "[ab]*"}
        query = spool.start(str(log_dir), RunOptions(trigger_ms=10), **options)
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    # The byte 0xFF is deliberately invalid UTF-8.
    append_and_run(a=f"{BOM}one\n\n{'long ' * 6}\r".encode(), other=b"no\n", _a=b"no\n")
    append_and_run(a=b"\ncaf\xc3", b=b" new \xff\r\n")
    # Simulate a crash, then rotate a log before the uncommitted micro-batch is replayed.
    delete_last_commit(f"{tmp_path}/spool/checkpoint")
    (log_dir / "b").rename(log_dir / "b1")
    append_and_run(
        a=b"\xa9\nunfinished and longer than a batch", b1=b"rest\n", b=b"successor\n"
    )

    assert to_multiset(spool.read().drop("arrived_at")) == to_multiset(
        [
            ("a", 0, f"{BOM}one"),
            ("a", 7, ""),
            ("a", 8, "long " * 6),
            ("a", 40, "caf\xe9"),
        ]
        + [
            ("b", 0, " new \N{REPLACEMENT CHARACTER}"),
            ("b1", 8, "rest"),
            ("b", 0, "successor"),
        ]
    )
    offset_files = (tmp_path / "spool" / "checkpoint" / "offsets").glob("[0-9]*")
    offsets = [
        TailOffset.of(json.loads(file.read_text().splitlines()[-1]))
        for file in offset_files
    ]
    cumulative_bytes = sorted(
        sum(map(offset.position, offset.files)) for offset in offsets
    )
    assert (
        max(after - before for before, after in pairwise([0, *cumulative_bytes])) == 16
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_tailed_feed_lines_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    start_ms = time.time_ns() // 10**6
    lines = streams.stream_growing_files(spark, data_dir).where(
        f"read_ms >= {start_ms}"
    )
    assert to_multiset(lines.drop("read_ms")) == to_multiset(
        run_duckdb_query(data_dir, streams_sql.UNTIMED_GROWING_FILES)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_tailed_words_are_counted_once_with_durations_based_on_read_time(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    start_time = time.monotonic()
    table = streams.stream_followed_session_table(spark, data_dir).toArrow()
    expected = run_duckdb_query(data_dir, streams_sql.UNTIMED_FOLLOWED_SESSION_TABLE)
    assert to_multiset(table.drop_columns("duration_ms")) == to_multiset(expected)

    sessions = table.to_pandas()
    assert sessions.duration_ms.between(
        0, (time.monotonic() - start_time) * 1_000
    ).all()
    assert not sessions[sessions.num_events == 1].duration_ms.any()
    assert sessions.duration_ms.any() or tables == "empty_dir"


def test_text_files_preserve_leading_bom_and_are_read_in_bounded_batches(
    spark, tmp_path
):
    payloads = [f"{BOM}a\n{BOM}a", "\nb", f"{BOM}{BOM}"]
    write_text_files(
        make_df(spark, zip(payloads), "payload STRING"), f"{tmp_path}/inbox"
    )
    batches = []
    lines = stream_text_file_lines(spark, f"{tmp_path}/inbox", batch_bytes=1).select(
        "line"
    )
    writer = foreach_batch_writer(
        lines,
        lambda batch_df, _: batches.append([row.line for row in batch_df.collect()]),
    )
    await_all(start_query(spark, writer, "lines", f"{tmp_path}/checkpoint", CATCH_UP))
    assert sorted(batches) == sorted(payload.split("\n") for payload in payloads)
