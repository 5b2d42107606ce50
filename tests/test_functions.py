from __future__ import annotations

import subprocess
import sys
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lulltrack.functions import clock, text
from lulltrack.functions.shipping import broadcast_by_value
from lulltrack.operators.events import to_keyed_events, require_columns, to_word_events
from lulltrack.streaming.combine import combine_batches
from tests.support import to_multiset, make_df


def applied(spark, column_func, values, data_type="STRING"):
    df = make_df(spark, enumerate(values), f"n INT, value {data_type}")
    return [row[1] for row in sorted(df.select("n", column_func("value")).collect())]


def test_words_drops_only_trailing_empty_tokens(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        " ": [],
        "a\tb\t": ["a\tb\t"],
        "A, a\N{NO-BREAK SPACE}": ["A,", "a\N{NO-BREAK SPACE}"],
    }
    assert applied(spark, text.words, cases) == list(cases.values())


def test_lines_splits_only_on_lf_crlf_and_cr(spark):
    cases = {
        "a\nb\r\nc\rd": ["a", "b", "c", "d"],
        "a\r\n": ["a"],
        "a\n\n": ["a", ""],
        "a\n\r": ["a", ""],
        "\n": [""],
        "a\N{LINE SEPARATOR}b\x0bc\x85": ["a\N{LINE SEPARATOR}b\x0bc\x85"],
        "": None,
        None: None,
    }
    assert applied(spark, text.lines, cases) == list(cases.values())


def test_clean_key_normalizes_to_nfc_then_lowercases_ascii_then_strips(spark):
    cases = {
        ' "Anon",\t': "anon",
        "cafe\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}.": "caf\xe9",
        "E\N{COMBINING ACUTE ACCENT}COLE": "\xc9cole",
        "\N{KELVIN SIGN}": "k",
        "a.b": "a.b",
        ".;": "",
    }
    assert applied(spark, text.clean_key, cases) == list(cases.values())


@pytest.mark.parametrize("kind", ["TIMESTAMP", "TIMESTAMP_NTZ"])
def test_epoch_ms_rounds_down_regardless_of_session_time_zone(spark, kind):
    dst_timestamp_us = 1_720_000_000_123_999
    df = make_df(spark, [(dst_timestamp_us,), (-1,), (999,)], f"time {kind}")
    result_df = df.select(clock.epoch_ms(df, "time"))
    assert to_multiset(result_df) == to_multiset([(1_720_000_000_123,), (-1,), (0,)])


def test_epoch_ms_rejects_non_timestamp_types(spark):
    with pytest.raises(TypeError, match="not string"):
        clock.epoch_ms(make_df(spark, [], "time STRING"), "time")


def test_utc_date_handles_pre_epoch_timestamps(spark):
    dates = applied(spark, clock.utc_date, [-1, 0, clock.DAY_MS - 1], "BIGINT")
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


def test_to_epoch_ms_treats_naive_values_as_utc():
    assert clock.to_epoch_ms(date(1970, 1, 2)) == clock.DAY_MS
    assert clock.to_epoch_ms(datetime(1970, 1, 1, 1)) == clock.HOUR_MS
    assert (
        clock.to_epoch_ms(datetime(1970, 1, 1, 1, tzinfo=timezone(timedelta(hours=1))))
        == 0
    )


def test_to_keyed_events_accepts_expressions_and_drops_nulls(spark):
    records = make_df(
        spark, [(7, 1_500), (None, 1_500), (8, None)], "user BIGINT, at TIMESTAMP"
    )
    assert to_multiset(
        to_keyed_events(records, F.col("user") * 2, "at")
    ) == to_multiset([("14", 1)])


def test_space_only_line_is_dropped_unless_kept_to_advance_clock(spark):
    lines = make_df(
        spark, [("a a", 1_000), ("  ", 2_000)], "line STRING, arrived_at TIMESTAMP"
    )
    assert to_multiset(to_word_events(lines).select("id", "event_ms")) == to_multiset(
        [("a", 1), ("a", 1)]
    )
    assert (
        to_multiset(to_word_events(lines, keep_wordless=True).select("id", "event_ms"))[
            (None, 2)
        ]
        == 1
    )


def test_require_columns_reports_all_schema_errors(spark):
    with pytest.raises(
        ValueError, match="line is missing; column at is string, not timestamp"
    ):
        require_columns(make_df(spark, [], "at STRING"), "line STRING, at TIMESTAMP")


def test_broadcast_unpickles_without_package_installed(spark, tmp_path):
    broadcast = broadcast_by_value(spark, combine_batches)
    script = "import pickle, sys; sys.modules['lulltrack'] = None; pickle.load(sys.stdin.buffer)"
    with open(broadcast._path, "rb") as pickled:
        subprocess.run(
            [sys.executable, "-c", script], stdin=pickled, cwd=tmp_path, check=True
        )
    assert broadcast.value.__name__ == "combine_batches"
