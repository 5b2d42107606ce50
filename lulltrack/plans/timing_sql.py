"""DuckDB SQL reference queries for the jobs in ``timing``."""

from lulltrack.plans.shared_sql import (
    ARRIVALS_CTE,
    EVENTS_CTE,
    TRIGGERS_CTE,
    UPDATES_CTE,
    floor_div,
    gap_sessions_sql,
    to_millis,
    session_numbering_sql,
    totals,
)

WATERMARK_LATE_EVENTS = f"""
WITH {EVENTS_CTE},
ticked AS (SELECT *, {floor_div("arrived_ms", 10_000)} AS tick FROM kept),
marked AS (
    SELECT *, max(event_ms) FILTER (event_ms <= arrived_ms) OVER (
                  ORDER BY tick RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS mark
    FROM ticked
)
SELECT event_id, id, event_ms, arrived_ms, mark - event_ms AS behind_ms
FROM marked WHERE event_ms < mark"""

FEED_DELAY_PROFILE = f"""
WITH delays AS (
    SELECT feed_id, {to_millis("arrived_at")} - {to_millis("event_time")} AS delay,
           count(*) OVER (PARTITION BY feed_id ORDER BY delay) AS not_above,
           count(*) OVER (PARTITION BY feed_id) AS total
    FROM session_events WHERE event_time IS NOT NULL
)
SELECT feed_id, endpoint, count(*) AS num_events, count(*) FILTER (delay < 0) AS num_early,
       count(*) FILTER (delay > 10000) AS num_late,
       min(delay) FILTER (not_above * 100 >= total * 50) AS p50_ms,
       min(delay) FILTER (not_above * 100 >= total * 99) AS p99_ms
FROM delays LEFT JOIN feeds USING (feed_id) GROUP BY feed_id, endpoint"""

LATE_EVENT_CORRECTIONS = f"""
WITH {EVENTS_CTE},
on_time AS (SELECT * FROM kept WHERE arrived_ms - event_ms <= 10000),
published AS ({gap_sessions_sql("on_time")}),
actual AS (
    SELECT id, {totals()}, count(*) FILTER (arrived_ms - event_ms > 10000) AS num_late
    FROM ({session_numbering_sql("kept")}) GROUP BY id, session_no HAVING num_late > 0
)
SELECT a.id, a.start_ms, a.duration_ms, a.num_events, num_late, count(p.id) AS num_replaced,
       CASE count(p.id) WHEN 0 THEN 'new' WHEN 1 THEN 'extended' ELSE 'joined' END AS kind
FROM actual a LEFT JOIN published p ON a.id = p.id AND p.start_ms BETWEEN a.start_ms AND a.end_ms
GROUP BY a.id, a.start_ms, a.duration_ms, a.num_events, num_late"""

ARRIVAL_VS_EVENT_TIME_SESSIONS = f"""
WITH {EVENTS_CTE},
by_event AS (SELECT id, event_ms, arrived_ms, session_no AS event_no FROM ({session_numbering_sql("kept")})),
by_both AS ({session_numbering_sql("by_event", "arrived_ms")}),
arrival AS (
    SELECT id, count(*) AS n, sum(length) AS length, count(*) FILTER (others > 1) AS crossing
    FROM (
        SELECT id, max(arrived_ms) - min(arrived_ms) AS length, count(DISTINCT event_no) AS others
        FROM by_both GROUP BY id, session_no
    ) GROUP BY id
),
happened AS (
    SELECT id, count(*) AS n, sum(length) AS length, count(*) FILTER (others > 1) AS crossing
    FROM (
        SELECT id, max(event_ms) - min(event_ms) AS length, count(DISTINCT session_no) AS others
        FROM by_both GROUP BY id, event_no
    ) GROUP BY id
)
SELECT id, a.n AS arrival_sessions, e.n AS event_sessions,
       CAST(a.length AS BIGINT) AS arrival_duration_ms,
       CAST(e.length AS BIGINT) AS event_duration_ms,
       e.crossing AS split_sessions, a.crossing AS mixed_sessions
FROM arrival a JOIN happened e USING (id)"""

RESTART_CUT_SESSIONS = f"""
WITH {ARRIVALS_CTE}, {TRIGGERS_CTE},
restarts AS (
    SELECT run_id, min(fired_ms) AS restart_ms FROM fired
    WHERE run_id > (SELECT min(run_id) FROM fired) GROUP BY run_id
),
sessions AS (
    SELECT min(arrived_ms) AS start_ms, max(arrived_ms) AS end_ms, list(arrived_ms) AS times
    FROM ({session_numbering_sql("arrivals", "arrived_ms")}) GROUP BY id, session_no
)
SELECT run_id, restart_ms, count(start_ms) AS open_sessions,
       count(*) FILTER (end_ms >= restart_ms) AS cut_sessions,
       CAST(coalesce(sum(len([t FOR t IN times IF t < restart_ms])), 0) AS BIGINT)
           AS forgotten_events
FROM restarts LEFT JOIN sessions ON start_ms < restart_ms AND end_ms + 180000 >= restart_ms
GROUP BY run_id, restart_ms"""

SESSIONIZE_REPAIRED_TIMES = f"""
WITH {EVENTS_CTE},
repaired AS (
    SELECT id, event_ms > arrived_ms OR arrived_ms - event_ms > 2592000000 AS wrong,
           CASE WHEN wrong THEN arrived_ms ELSE event_ms END AS time_ms
    FROM kept
)
SELECT id, start_ms, duration_ms, num_events, num_repaired
FROM (
    SELECT id, {totals("time_ms")}, count(*) FILTER (wrong) AS num_repaired
    FROM ({session_numbering_sql("repaired", "time_ms")}) GROUP BY id, session_no
)"""

EXPIRY_LAG_PROFILE = f"""
WITH {UPDATES_CTE}, {TRIGGERS_CTE},
closings AS (
    SELECT fired_ms, fired_ms - lag(fired_ms) OVER w - 180000 AS lag_ms
    FROM updates JOIN fired USING (batch_id) WINDOW w AS (PARTITION BY id ORDER BY batch_id)
    QUALIFY expired AND NOT lag(expired) OVER w
)
SELECT 3600000 * {floor_div("fired_ms", 3_600_000)} AS hour_ms, count(*) AS num_expiries,
       count(*) FILTER (lag_ms <= 0) AS num_early, avg(lag_ms) AS mean_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM closings GROUP BY 1"""
