"""DuckDB reference queries that define the expected output of the jobs in ``sessions``."""

from lulltrack.plans.shared_sql import (
    EVENT_TICKS_CTE,
    EVENTS_CTE,
    LATEST_SESSIONS_SQL,
    SESSIONS_CTE,
    TICK_UPDATES_SQL,
    VISITS_CTE,
    date_of,
    floor_div,
    to_millis,
    session_numbering_sql,
    totals,
)

SESSIONIZE_GAP = f"""
WITH {SESSIONS_CTE}
SELECT id, start_ms, duration_ms, num_events,
       end_ms + 180000 < (SELECT {to_millis("max(arrived_at)")} FROM session_events) AS expired
FROM sessions"""

SESSION_TOTALS = f"""
WITH {EVENTS_CTE}
SELECT id, num_events, start_ms, end_ms, duration_ms
FROM (SELECT id, {totals()} FROM kept GROUP BY id)"""

SESSION_TOTALS_INCREMENTAL = f"""
WITH {EVENTS_CTE},
batched AS (
    SELECT *, {floor_div("arrived_ms", 10_000)} AS batch,
           min(batch) OVER (PARTITION BY id) AS first_batch
    FROM kept
)
SELECT id, count(DISTINCT batch) AS num_batches, count(*) AS num_events,
       min(event_ms) FILTER (batch = first_batch) AS start_ms, max(event_ms) AS end_ms,
       end_ms - start_ms AS duration_ms, start_ms - min(event_ms) AS missed_ms
FROM batched GROUP BY id"""

BACKFILL_SESSION_UPDATES = f"WITH {EVENT_TICKS_CTE} {TICK_UPDATES_SQL}"

BACKFILL_SESSION_TABLE = f"WITH {EVENT_TICKS_CTE} {LATEST_SESSIONS_SQL}"

USER_SESSIONS = f"""
WITH {VISITS_CTE}
SELECT id, start_ms, duration_ms, num_events,
       end_ms + 21600000 < (SELECT max(event_ms) FROM visits) AS expired,
       types[1] AS first_type, types[-1] AS last_type
FROM (
    SELECT id, {totals()},
           list(event_type ORDER BY event_ms, event_id, event_type NULLS FIRST) AS types
    FROM ({session_numbering_sql("visits", gap="21600000")}) GROUP BY id, session_no
)"""

EVENTS_WITH_SESSION = f"""
WITH {EVENTS_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY id, session_no ORDER BY event_ms, event_id)
                  AS event_no
    FROM ({session_numbering_sql("kept")})
)
SELECT id, session_no, event_no, event_id, event_ms,
       min(event_ms) OVER s AS start_ms, max(event_ms) OVER s AS end_ms,
       event_ms - lag(event_ms) OVER (s ORDER BY event_no) AS gap_ms
FROM placed WINDOW s AS (PARTITION BY id, session_no)"""

SESSIONIZE_FEED_TIMEOUTS = f"""
WITH {EVENTS_CTE},
timed AS (
    SELECT id, event_ms, event_ms + 1000 * CAST(
               CASE WHEN idle_timeout_s > 0 THEN idle_timeout_s ELSE 180 END AS BIGINT) AS deadline
    FROM kept LEFT JOIN feeds USING (feed_id)
),
marked AS (
    SELECT *, CASE WHEN event_ms <= max(deadline) OVER (PARTITION BY id ORDER BY event_ms
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
    FROM timed
)
SELECT id, start_ms, duration_ms, num_events, deadline_ms
FROM (
    SELECT id, {totals()}, max(deadline) AS deadline_ms
    FROM (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY event_ms) AS session_no FROM marked)
    GROUP BY id, session_no
)"""

SESSIONIZE_MAX_LENGTH = f"""
WITH RECURSIVE {EVENTS_CTE},
runs AS MATERIALIZED (SELECT id, session_no, event_ms FROM ({session_numbering_sql("kept")})),
openings(id, session_no, opened_ms, continued) AS (
    SELECT id, session_no, min(event_ms), false FROM runs GROUP BY id, session_no
    UNION ALL
    SELECT o.id, o.session_no, min(event_ms), true
    FROM openings o JOIN runs r
        ON o.id = r.id AND o.session_no = r.session_no AND event_ms > opened_ms + 1800000
    GROUP BY o.id, o.session_no
)
SELECT id, start_ms, duration_ms, num_events, continued
FROM (
    SELECT r.id, {totals()}, continued
    FROM runs r ASOF JOIN openings o ON r.id = o.id AND event_ms >= opened_ms
    GROUP BY r.id, opened_ms, continued
)"""

SESSIONIZE_UNTIL_PURCHASE = f"""
WITH {VISITS_CTE},
placed AS (
    SELECT *, event_type IS NOT DISTINCT FROM 'purchase' AS purchase,
           row_number() OVER (PARTITION BY id ORDER BY event_ms, event_id, purchase) AS place
    FROM visits
),
marked AS (
    SELECT *, CASE WHEN event_ms - lag(event_ms) OVER w <= 21600000 AND NOT lag(purchase) OVER w
                   THEN 0 ELSE 1 END AS opens
    FROM placed WINDOW w AS (PARTITION BY id ORDER BY place)
)
SELECT user_id, session_no, start_ms, duration_ms, num_events, purchased
FROM (
    SELECT user_id, session_no, {totals()}, bool_or(purchase) AS purchased
    FROM (
        SELECT *, CAST(sum(opens) OVER (PARTITION BY id ORDER BY place) AS BIGINT) AS session_no
        FROM marked
    )
    GROUP BY user_id, session_no
)"""

SESSIONIZE_NORMALIZED_KEYS = f"""
WITH {EVENTS_CTE},
cleaned AS (
    SELECT trim(translate(nfc_normalize(id), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                          'abcdefghijklmnopqrstuvwxyz'), ' ,.;"' || chr(9) || chr(160)) AS id,
           kept.id AS spelling, event_ms
    FROM kept
)
SELECT id, start_ms, duration_ms, num_events, num_spellings
FROM (
    SELECT id, {totals()}, count(DISTINCT spelling) AS num_spellings
    FROM ({session_numbering_sql("cleaned")}) WHERE id <> '' GROUP BY id, session_no
)"""

DAILY_SESSION_LOAD = f"""
WITH {EVENTS_CTE}
SELECT id, start_ms, duration_ms, num_events, first_load, last_load
FROM (
    SELECT id, {totals()}, {date_of("min(arrived_ms)")} AS first_load,
           {date_of("max(arrived_ms)")} AS last_load
    FROM ({session_numbering_sql("kept")}) GROUP BY id, session_no
)"""
