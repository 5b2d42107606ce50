"""Small synthetic input tables that cover the jobs' boundary conditions.

Timestamps fall on a coarse grid with up to 1 ms of jitter, so gaps equal to the idle timeout, tied
timestamps and timestamps on a tick, hour or day boundary are common.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lulltrack.functions.clock import DAY_MS, HOUR_MS, to_epoch_ms

MIDNIGHT_MS = to_epoch_ms(datetime(2025, 3, 7, tzinfo=UTC))

EDGE_CASE_KEYS = [
    *[
        "a",
        "A",
        "a,",
        " a\N{NO-BREAK SPACE}",
        "b",
        "",
        "-",
        "null",
        "x\ty",
        ".;",
        "k" * 2_100,
    ],
    *["\xe9", "\xc9", "e\N{COMBINING ACUTE ACCENT}"],
    # These two keys sort in opposite orders by code point and by UTF-16 code unit.
    *["\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"],
]

_TIME = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_SESSION_COLUMNS = {
    "id": _TEXT,
    "duration_ms": _LONG,
    "num_events": _INT,
    "expired": pa.bool_(),
}
_TABLE_COLUMNS = {
    "session_events": {
        "event_id": _LONG,
        "session_id": _TEXT,
        "event_time": _TIME,
        "arrived_at": _TIME,
        "feed_id": _LONG,
    },
    "raw_lines": {
        "line_id": _LONG,
        "feed_id": _LONG,
        "line": _TEXT,
        "arrived_at": _TIME,
    },
    "text_blocks": {
        "block_id": _LONG,
        "feed_id": _LONG,
        "payload": _TEXT,
        "arrived_at": _TIME,
    },
    "session_table": _SESSION_COLUMNS,
    "session_state": {
        "id": _TEXT,
        "num_events": _INT,
        "start_ms": _LONG,
        "end_ms": _LONG,
        "deadline_ms": _LONG,
    },
    "session_updates": {"batch_id": _LONG, **_SESSION_COLUMNS},
    "staged_updates": _SESSION_COLUMNS,
    "key_labels": {"id": _TEXT, "automated": pa.bool_(), "labelled_at": _TIME},
    "trigger_log": {"batch_id": _LONG, "run_id": _LONG, "fired_at": _TIME},
    "feeds": {"feed_id": _LONG, "endpoint": _TEXT, "idle_timeout_s": _INT},
    "events": {
        "event_id": _LONG,
        "ts": pa.timestamp("us"),
        "user_id": _LONG,
        "event_type": _TEXT,
        "value": pa.float64(),
    },
}
_INT_MAX = 2**31 - 1


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, {name: [] for name in _TABLE_COLUMNS})


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    generator = _EdgeCaseGenerator(seed)
    return _write(
        output_dir, {name: getattr(generator, name)() for name in _TABLE_COLUMNS}
    )


def _write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = pa.schema(_TABLE_COLUMNS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.05):
        return None if self.random() < null_rate else value

    def key(self) -> str:
        return "a" if self.random() < 0.33 else self.choice(EDGE_CASE_KEYS)

    def feed(self) -> int | None:
        return self.maybe(self.choice([1, 1, 1, 2, 3, 4, 5, 6, 99]))

    def moment_ms(self, steps: int = 360, step_ms: int = 10_000) -> int:
        return (
            MIDNIGHT_MS
            + self.randint(-steps, steps) * step_ms
            + self.choice([0, 0, 0, -1, 1])
        )

    def micros(self, time_ms: int) -> int:
        return time_ms * 1_000 + self.choice([0, 0, 1, 999])

    def moment_us(self) -> int:
        return self.micros(self.moment_ms())

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def totals(self) -> tuple[int, int, bool]:
        num_events = self.choice([1, 2, 3, 4, _INT_MAX])
        return self.choice([0, 5, 9]), num_events, self.random() < 0.35

    def session_events(self) -> list[tuple]:
        rows = []
        for _ in range(700):
            time_ms = self.moment_ms()
            delay_ms = self.choice(
                [0, 0, 1, 9_999, 10_000, 10_001, 20_000, -1, 400_000, DAY_MS]
            )
            clock_skew_ms = self.choice([0] * 40 + [-MIDNIGHT_MS, 365 * DAY_MS, DAY_MS])
            event = (self.randint(1, 400), self.maybe(self.key()))
            event += (self.maybe(self.micros(time_ms + clock_skew_ms)),)
            for retry_ms in self.choice([[0]] * 9 + [[0, 30_000]]):
                rows.append(
                    (*event, self.micros(time_ms + delay_ms + retry_ms), self.feed())
                )
        return self.with_repeats(rows)

    def line(self) -> str:
        rare_keys = [
            f"v{self.randint(1, 90)}" for _ in range(self.choice([0, 0, 1, 2]))
        ]
        words = [self.key() for _ in range(self.randint(0, 3))] + rare_keys
        return " ".join(words) + self.choice(["", "", "", " ", "  "])

    def raw_lines(self) -> list[tuple]:
        rows = [
            (
                line_id,
                self.feed(),
                self.maybe(self.line()),
                self.maybe(self.moment_us()),
            )
            for line_id in range(300)
        ]
        last_us = max(row[3] or 0 for row in rows)
        return self.with_repeats(
            [
                *rows,
                (300, 1, "  ", last_us + 60_000_000),
                (301, 1, None, last_us + 900_000_000),
            ]
        )

    def text_blocks(self) -> list[tuple]:
        def generate_payload() -> str:
            endings = [
                "\n",
                "\r\n",
                "\r",
                "\r\r",
                "\n\r",
                "",
                "\x0b",
                "\N{LINE SEPARATOR}",
                "\x85",
            ]
            return "".join(
                self.line() + self.choice(endings) for _ in range(self.randint(0, 4))
            )

        payloads = [
            "\n",
            "\r",
            "\r\n",
            "\r\r",
            "",
            None,
            *[generate_payload() for _ in range(80)],
        ]
        return self.with_repeats(
            [
                (n, self.feed(), text, self.moment_us())
                for n, text in enumerate(payloads)
            ]
        )

    def session_table(self) -> list[tuple]:
        return [
            (key, *self.totals())
            for key in [*self.sample(EDGE_CASE_KEYS, 9), "gone", "idle"]
        ]

    def session_state(self) -> list[tuple]:
        rows = []
        for key in [*self.sample(EDGE_CASE_KEYS, 9), "idle", "unseen"]:
            end_ms = self.choice(
                [self.moment_ms(), self.moment_ms(20) - HOUR_MS, MIDNIGHT_MS * 2]
            )
            duration_ms, num_events, _ = self.totals()
            due_ms = self.moment_ms(1) - HOUR_MS
            deadline_ms = end_ms if end_ms == MIDNIGHT_MS * 2 else due_ms
            rows.append((key, num_events, end_ms - duration_ms, end_ms, deadline_ms))
        return rows

    def session_updates(self) -> list[tuple]:
        update_keys = {
            (self.randint(0, 640), self.maybe(self.key())): None for _ in range(400)
        }
        return self.with_repeats(
            [(*update_key, *self.totals()) for update_key in update_keys]
        )

    def staged_updates(self) -> list[tuple]:
        def generate_row() -> tuple:
            key = self.maybe(self.choice([*EDGE_CASE_KEYS, *"cdefghijk"]), 0.2)
            duration_ms, num_events, expired = self.totals()
            sign = self.choice([1] * 9 + [-1])
            return (
                key,
                self.maybe(sign * duration_ms),
                self.maybe(num_events),
                self.maybe(expired),
            )

        return self.with_repeats([generate_row() for _ in range(40)])

    def key_labels(self) -> list[tuple]:
        label_times_us = [(MIDNIGHT_MS + days * DAY_MS) * 1_000 for days in (4, 5)]
        return [
            (key, self.maybe(self.random() < 0.5), self.choice(label_times_us))
            for key in [*self.sample(EDGE_CASE_KEYS, 12), "gone"]
        ]

    def trigger_log(self) -> list[tuple]:
        """Generate skipped, repeated and out-of-order triggers, with gaps over the idle timeout."""
        rows, time_ms = [], MIDNIGHT_MS - HOUR_MS
        for batch in range(0, 600, 2):
            fired_ms = time_ms + self.choice([0] * 12 + [1, -1, -25_000]) * (batch > 0)
            rows.append(
                (batch + self.randint(0, 1), batch // 100, self.micros(fired_ms))
            )
            time_ms += self.choice([10_000] * 40 + [0, 20_000, 180_000, 300_000])
        return rows

    def feeds(self) -> list[tuple]:
        timeouts_s = [180, 10, 600, None, 0, -5, 30]
        return [
            (n, f"feed{n}.invalid:9", timeout_s)
            for n, timeout_s in enumerate(timeouts_s, 1)
        ]

    def events(self) -> list[tuple]:
        event_types = [
            "view",
            "view",
            "click",
            "click",
            "purchase",
            "Purchase",
            "error",
            None,
        ]
        values = [12.5, 3.0, 0.0, -0.75, 840.0, 7.25, None, float("nan"), float("-inf")]
        return self.with_repeats(
            [
                (
                    self.randint(1, 3),
                    self.maybe(self.micros(self.moment_ms(60, 3 * HOUR_MS))),
                    self.maybe(self.choice([1, 1, 1, 2, -3, 10])),
                    self.choice(event_types),
                    values[i % len(values)],
                )
                for i in range(600)
            ]
        )
