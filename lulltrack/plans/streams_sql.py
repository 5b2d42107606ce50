"""DuckDB reference queries for the deterministic output of the jobs in ``streams``.

Queries prefixed with ``UNTIMED_`` return all of the job's columns except the timing-dependent one.
"""

from lulltrack.plans.shared_sql import (
    ARRIVALS_CTE,
    EVENT_TICKS_CTE,
    EVENTS_CTE,
    TRIGGERS_CTE,
    LATEST_SESSIONS_SQL,
    SESSION_TABLE_CTE,
    TICK_UPDATES_SQL,
    UPDATES_CTE,
    WORDS_CTE,
    date_of,
    floor_div,
    gap_sessions_sql,
    to_millis,
    session_numbering_sql,
    tick_history_ctes,
    word_events_sql,
)


def _line_clock_sql(lines_table: str) -> str:
    return (
        f"SELECT {floor_div(to_millis('max(arrived_at)'), 10_000)} AS tick "
        f"FROM {lines_table} WHERE line IS NOT NULL"
    )


_WORD_TICKS_CTE = (
    f"{WORDS_CTE}, {tick_history_ctes('words', _line_clock_sql('raw_lines'))}"
)

_ON_TIME_EVENTS_CTE = f"""{EVENTS_CTE},
accepted AS (SELECT * FROM kept WHERE arrived_ms - event_ms BETWEEN 0 AND 10000)"""

STREAM_SESSION_TABLE = f"WITH {_WORD_TICKS_CTE} {LATEST_SESSIONS_SQL}"

STREAM_EVENT_SESSION_TABLE = f"WITH {EVENT_TICKS_CTE} {LATEST_SESSIONS_SQL}"

STREAM_AFTER_BACKFILL = STREAM_EVENT_SESSION_TABLE

STREAM_SESSION_UPDATES = f"WITH {_WORD_TICKS_CTE} {TICK_UPDATES_SQL}"

STREAM_OPEN_SESSION_STATE = f"""
WITH {_WORD_TICKS_CTE}
SELECT id, num_events, start_ms, end_ms FROM tick_sessions WHERE NOT expired"""

STREAM_TIMER_STATE = f"""
WITH {WORDS_CTE}
SELECT id, count(*) AS num_events, max(event_ms) AS end_ms FROM words GROUP BY id"""

STREAM_SESSION_TABLE_RESET = f"""
WITH later_lines AS (
    SELECT * FROM raw_lines WHERE arrived_at >= (
        SELECT min(fired_at) FROM trigger_log WHERE run_id = (SELECT max(run_id) FROM trigger_log)
    )
),
words AS ({word_events_sql("later_lines")}), {tick_history_ctes("words", _line_clock_sql("later_lines"))}
{LATEST_SESSIONS_SQL}"""

STREAM_SESSION_TABLE_RESUME = f"""
WITH {WORDS_CTE}, {SESSION_TABLE_CTE}, clock AS ({_line_clock_sql("raw_lines")}),
parts AS (
    SELECT id, true AS saved, CAST(num_events AS BIGINT) AS n, start_ms AS lo, end_ms AS hi
    FROM session_state
    UNION ALL
    SELECT id, false, count(*), event_ms, event_ms FROM words GROUP BY id, event_ms
),
marked AS (
    SELECT *, {floor_div("lo", 10_000)} - {floor_div("max(hi) OVER earlier", 10_000)} AS silence,
           CASE WHEN silence <= 19 THEN 0 ELSE 1 END AS opens
    FROM parts
    WINDOW earlier AS (
        PARTITION BY id ORDER BY saved DESC, lo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
latest AS (
    SELECT id, max(hi) - first(lo ORDER BY saved DESC, lo) AS duration_ms,
           CAST(sum(n) AS BIGINT) AS num_events,
           coalesce((SELECT tick FROM clock) >= {floor_div("max(hi)", 10_000)} + 19, false)
               AS expired
    FROM (
        SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY saved DESC, lo) AS session_no
        FROM marked
    )
    GROUP BY id, session_no QUALIFY session_no = max(session_no) OVER (PARTITION BY id)
)
SELECT * FROM latest UNION ALL SELECT * FROM stored ANTI JOIN latest USING (id)"""

STREAM_STATE_METRICS = f"""
WITH {_WORD_TICKS_CTE},
changes AS (
    SELECT tick, n, 1 AS active, CAST(opened AS INTEGER) AS opened, 0 AS closed FROM running
    UNION ALL
    SELECT tick + 19, 0, 0, 0, 1 FROM tick_sessions WHERE expired
)
SELECT tick, CAST(sum(n) AS BIGINT) AS num_events, CAST(sum(active) AS BIGINT) AS active_keys,
       CAST(sum(opened) AS BIGINT) AS sessions_opened,
       CAST(sum(closed) AS BIGINT) AS sessions_expired,
       CAST(sum(sum(opened - closed)) OVER (ORDER BY tick) AS BIGINT) AS open_sessions
FROM changes GROUP BY tick"""

STREAM_UPSERT_SINK = f"""
WITH {SESSION_TABLE_CTE}, {UPDATES_CTE}
SELECT id, duration_ms, num_events, expired FROM (FROM updates UNION ALL BY NAME FROM stored)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC NULLS LAST) = 1
UNION ALL
SELECT id, duration_ms, num_events, expired
FROM (SELECT DISTINCT * FROM session_updates WHERE id IS NULL)"""

STREAM_UPDATE_ROLLUP = f"""
WITH {UPDATES_CTE}, {TRIGGERS_CTE},
compared AS (
    SELECT *, lag(num_events) OVER w AS before,
           coalesce(NOT lag(expired) OVER w AND before < num_events, false) AS continues
    FROM updates JOIN fired USING (batch_id) WINDOW w AS (PARTITION BY id ORDER BY batch_id)
)
SELECT 3600000 * {floor_div("fired_ms", 3_600_000)} AS hour_ms,
       CAST(sum(CASE WHEN expired THEN 0 WHEN continues THEN num_events - before
                     ELSE num_events END) AS BIGINT) AS new_events,
       count(*) FILTER (NOT expired AND NOT continues) AS sessions_opened,
       count(*) FILTER (expired) AS sessions_expired
FROM compared GROUP BY 1"""

STREAM_TEXT_LINES = rf"""
WITH cut AS (
    SELECT block_id, arrived_at, regexp_split_to_array(payload, '\r\n|\n|\r') AS parts
    FROM (SELECT DISTINCT * FROM text_blocks)
),
pieces AS (
    SELECT *, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM cut
)
SELECT block_id, CAST(line_no AS INTEGER) AS line_no, line, {to_millis("arrived_at")} AS arrived_ms
FROM pieces WHERE line <> '' OR line_no < len(parts)"""

STREAM_SESSIONS_EVENT_TIME = f"""
WITH {_ON_TIME_EVENTS_CTE}
SELECT id, start_ms, duration_ms, num_events FROM ({gap_sessions_sql("accepted")})
WHERE end_ms + 180000 < (SELECT max(event_ms) - 10000 FROM accepted)"""

STREAM_ACTIVE_KEYS = f"""
WITH {_ON_TIME_EVENTS_CTE}
SELECT window_ms, count(*) AS num_events, count(DISTINCT id) AS num_keys
FROM (
    SELECT id, 60000 * ({floor_div("event_ms", 60_000)} - unnest([0, 1, 2])) AS window_ms
    FROM accepted
)
GROUP BY window_ms"""

STREAM_DEDUP_SESSIONS = f"""
WITH {EVENTS_CTE}, once AS (SELECT DISTINCT event_id, id, event_time, event_ms FROM kept)
SELECT id, start_ms, duration_ms, num_events FROM ({gap_sessions_sql("once")})"""

STREAM_SESSION_ALERTS = f"""
WITH {ARRIVALS_CTE}
SELECT id, min(arrived_ms) OVER s AS start_ms, arrived_ms AS alert_ms
FROM ({session_numbering_sql("arrivals", "arrived_ms")})
WINDOW s AS (PARTITION BY id, session_no ORDER BY arrived_ms)
QUALIFY row_number() OVER s = 50"""

STREAM_FEED_SILENCE = f"""
WITH signs AS (SELECT DISTINCT feed_id, {to_millis("arrived_at")} AS last_ms FROM session_events)
SELECT feed_id, endpoint, last_ms,
       lead(last_ms) OVER (PARTITION BY feed_id ORDER BY last_ms) AS resumed_ms
FROM signs JOIN feeds USING (feed_id)
QUALIFY coalesce(resumed_ms, (SELECT max(last_ms) FROM signs)) - last_ms > 180000"""

STREAM_REORDERED_SESSION_TABLE = f"""
WITH {_ON_TIME_EVENTS_CTE},
watermark AS (SELECT {floor_div("max(event_ms) - 10000", 10_000)} - 1 AS tick FROM accepted),
released AS (
    SELECT id, event_ms, event_ms AS arrived_ms FROM accepted
    WHERE {floor_div("event_ms", 10_000)} <= (SELECT tick FROM watermark)
),
{tick_history_ctes("released", "SELECT tick FROM watermark")}
{LATEST_SESSIONS_SQL}"""

STREAM_EXPIRY_AFTER_RESTART = f"""
WITH {EVENTS_CTE}
SELECT id, count(*) AS num_events, min(event_ms) AS start_ms, max(event_ms) AS end_ms,
       true AS expired
FROM kept GROUP BY id"""

STREAM_STATE_HANDOVER = f"""
WITH {ARRIVALS_CTE}, {SESSION_TABLE_CTE},
saved AS (SELECT *, deadline_ms < epoch_ms(now()) AS overdue FROM session_state),
spans AS (
    SELECT id, num_events, start_ms, end_ms, true AS carried FROM saved WHERE NOT overdue
    UNION ALL
    SELECT id, 1, NULL, arrived_ms, arrived_ms < epoch_ms(TIMESTAMP '2025-03-07') FROM arrivals
),
candidates AS (
    SELECT id, max(end_ms) - coalesce(min(start_ms), min(end_ms)) AS duration_ms,
           CAST(sum(num_events) AS BIGINT) AS num_events, false AS expired,
           CAST(coalesce(sum(num_events) FILTER (carried), 0) AS BIGINT) AS carried_events,
           0 AS age
    FROM spans GROUP BY id
    UNION ALL SELECT id, end_ms - start_ms, num_events, true, 0, 1 FROM saved WHERE overdue
    UNION ALL SELECT *, 0, 2 FROM stored
)
SELECT * EXCLUDE (age) FROM candidates QUALIFY age = min(age) OVER (PARTITION BY id)"""

STREAM_STATE_CHANGES = f"""
WITH {_WORD_TICKS_CTE},
days AS (
    SELECT *, lead(arrival_date) OVER (ORDER BY arrival_date) AS next_date FROM (
        SELECT {date_of(to_millis("arrived_at"))} AS arrival_date,
               max({floor_div(to_millis("arrived_at"), 10_000)}) AS now
        FROM raw_lines WHERE line IS NOT NULL AND arrived_at IS NOT NULL GROUP BY 1
    )
),
open AS (
    SELECT arrival_date, next_date, id, struct_pack(num_events, start_ms, end_ms) AS session
    FROM days JOIN running ON tick <= now AND tick + 19 > now
    QUALIFY tick = max(tick) OVER (PARTITION BY arrival_date, id)
),
earlier AS (SELECT next_date AS arrival_date, id, session AS was FROM open WHERE next_date NOTNULL)
SELECT arrival_date, id,
       CASE WHEN was ISNULL THEN 'added' WHEN session ISNULL THEN 'removed' ELSE 'changed' END
           AS change,
       unnest(coalesce(session, was))
FROM open FULL JOIN earlier USING (arrival_date, id) WHERE session IS DISTINCT FROM was"""

UNTIMED_PROGRESS_LOG = f"""
WITH {EVENT_TICKS_CTE},
dated AS (
    SELECT {date_of(to_millis("arrived_at"))} AS arrival_date,
           {floor_div(to_millis("arrived_at"), 10_000)} AS tick,
           session_id ISNULL OR event_time ISNULL AS skipped
    FROM session_events
),
days AS (
    SELECT arrival_date, row_number() OVER w - 1 AS batch_id, count(*) AS input_rows,
           count(*) FILTER (skipped) AS skipped_rows,
           max(max(tick) FILTER (NOT skipped)) OVER w AS now
    FROM dated GROUP BY 1 WINDOW w AS (ORDER BY arrival_date)
),
steps AS (SELECT *, coalesce(lag(now) OVER (ORDER BY arrival_date), -1e18) AS since FROM days),
changes AS (SELECT id, tick FROM running UNION SELECT id, tick + 19 FROM tick_sessions)
SELECT arrival_date, batch_id, input_rows, skipped_rows,
       (SELECT count(*) FROM running WHERE opened AND tick > since AND tick <= now)
           AS sessions_opened,
       (SELECT count(DISTINCT id) FROM changes WHERE tick > since AND tick <= now) AS upserted_rows,
       (SELECT count(DISTINCT id) FROM running WHERE tick <= now AND tick + 19 > now)
           AS open_sessions
FROM steps"""

UNTIMED_GROWING_FILES = r"""
WITH files AS (
    SELECT feed_id, regexp_extract_all(string_agg(payload, '' ORDER BY arrived_at, block_id),
                                       '[^\r\n]*(?:\r\n|\n|\r)') AS lines
    FROM (SELECT DISTINCT * FROM text_blocks) GROUP BY feed_id
),
ended AS (SELECT feed_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS place FROM files)
SELECT feed_id,
       CAST(sum(strlen(text)) OVER (PARTITION BY feed_id ORDER BY place) - strlen(text) AS BIGINT)
           AS byte_offset,
       rtrim(text, chr(13) || chr(10)) AS line
FROM ended"""

UNTIMED_FOLLOWED_SESSION_TABLE = f"""
WITH finished AS (SELECT line, now() AS arrived_at FROM ({UNTIMED_GROWING_FILES}))
SELECT id, count(*) AS num_events, false AS expired FROM ({word_events_sql("finished")}) GROUP BY id"""
