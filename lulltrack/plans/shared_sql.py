"""Common table expressions, in DuckDB's SQL, that the jobs' statements share.

They state the rules row by row, with none of the jobs' pre-aggregation.
"""


def floor_div(value: str, width: int) -> str:
    """Division that rounds down; DuckDB's own rounds towards zero."""
    return f"CAST(floor(({value}) / {width}) AS BIGINT)"


def to_millis(timestamp: str) -> str:
    micros = f"epoch_us({timestamp})"
    return f"(({micros} - ({micros} % 1000 + 1000) % 1000) // 1000)"


def date_of(time_ms: str) -> str:
    return f"(DATE '1970-01-01' + CAST({floor_div(time_ms, 86_400_000)} AS INTEGER))"


def session_numbering_sql(
    source: str, time: str = "event_ms", gap: str = "180000", by: str = "id"
) -> str:
    """The rows of ``source`` with the ``session_no`` that the gap rule gives them."""
    return f"""
    SELECT *, CAST(sum(opens) OVER (PARTITION BY {by} ORDER BY {time}) AS BIGINT) AS session_no
    FROM (
        SELECT *, CASE WHEN {time} - lag({time}) OVER (PARTITION BY {by} ORDER BY {time}) <= {gap}
                       THEN 0 ELSE 1 END AS opens
        FROM {source}
    )"""


def totals(time: str = "event_ms") -> str:
    return (
        f"min({time}) AS start_ms, max({time}) AS end_ms, "
        f"max({time}) - min({time}) AS duration_ms, count(*) AS num_events"
    )


def gap_sessions_sql(source: str, time: str = "event_ms", gap: str = "180000") -> str:
    return (
        f"SELECT id, session_no, {totals(time)} FROM ({session_numbering_sql(source, time, gap)}) "
        "GROUP BY id, session_no"
    )


def word_events_sql(lines: str) -> str:
    """The words of ``lines`` that have text and time, as events."""
    return f"""
    SELECT *, {to_millis("arrived_at")} AS event_ms, {to_millis("arrived_at")} AS arrived_ms
    FROM (
        SELECT *, unnest(words) AS id, generate_subscripts(words, 1) AS word_no
        FROM (
            SELECT *, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []
                           ELSE string_split(rtrim(line, ' '), ' ') END AS words
            FROM {lines} WHERE line IS NOT NULL AND arrived_at IS NOT NULL
        )
    )"""


def tick_history_ctes(source: str, clock_source: str) -> str:
    """Defines ``clock``, ``running`` totals per key and tick, and whole ``tick_sessions``."""
    return f"""
    clock AS ({clock_source}),
    ticked AS (SELECT id, event_ms, {floor_div("arrived_ms", 10_000)} AS tick FROM {source}),
    per_tick AS (
        SELECT id, session_no, tick, count(*) AS n, min(event_ms) AS lo, max(event_ms) AS hi
        FROM ({session_numbering_sql("ticked", "tick", "19")}) GROUP BY ALL
    ),
    running AS (
        SELECT id, session_no, tick, n, first_value(lo) OVER w AS start_ms,
               max(hi) OVER w AS end_ms, end_ms - start_ms AS duration_ms,
               CAST(sum(n) OVER w AS BIGINT) AS num_events, row_number() OVER w = 1 AS opened
        FROM per_tick WINDOW w AS (PARTITION BY id, session_no ORDER BY tick)
    ),
    tick_sessions AS (
        SELECT *, tick + 19 <= (SELECT tick FROM clock) AS expired,
               session_no = max(session_no) OVER (PARTITION BY id) AS latest
        FROM running QUALIFY tick = max(tick) OVER (PARTITION BY id, session_no)
    )"""


EVENTS_CTE = f"""kept AS (
    SELECT session_id AS id, event_id, feed_id, event_time, {to_millis("event_time")} AS event_ms,
           {to_millis("arrived_at")} AS arrived_ms
    FROM session_events WHERE session_id IS NOT NULL AND event_time IS NOT NULL
)"""

ARRIVALS_CTE = f"""arrivals AS (
    SELECT session_id AS id, event_id, {to_millis("arrived_at")} AS arrived_ms
    FROM session_events WHERE session_id IS NOT NULL
)"""

VISITS_CTE = f"""visits AS (
    SELECT CAST(user_id AS VARCHAR) AS id, user_id, event_id, event_type, value,
           {to_millis("ts")} AS event_ms
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)"""

SESSIONS_CTE = f"{EVENTS_CTE}, sessions AS ({gap_sessions_sql('kept')})"

WORDS_CTE = f"words AS ({word_events_sql('raw_lines')})"

TRIGGERS_CTE = f"fired AS (SELECT batch_id, run_id, {to_millis('fired_at')} AS fired_ms FROM trigger_log)"

UPDATES_CTE = """updates AS (
    SELECT DISTINCT batch_id, id, duration_ms, CAST(num_events AS BIGINT) AS num_events, expired
    FROM session_updates WHERE id IS NOT NULL
)"""

SESSION_TABLE_CTE = """stored AS (
    SELECT id, duration_ms, CAST(num_events AS BIGINT) AS num_events, expired FROM session_table
)"""

EVENT_TICKS_CTE = f"""{EVENTS_CTE},
{tick_history_ctes("kept", f"SELECT {floor_div('max(arrived_ms)', 10_000)} AS tick FROM kept")}"""

TICK_UPDATES_SQL = """
SELECT tick, id, duration_ms, num_events, false AS expired FROM running
UNION ALL
SELECT tick + 19, id, duration_ms, num_events, true FROM tick_sessions WHERE expired"""

LATEST_SESSIONS_SQL = (
    "SELECT id, duration_ms, num_events, expired FROM tick_sessions WHERE latest"
)
