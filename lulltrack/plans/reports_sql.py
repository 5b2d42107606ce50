"""DuckDB reference queries for the jobs in ``reports``."""

from lulltrack.plans.shared_sql import (
    ARRIVALS_CTE,
    EVENTS_CTE,
    SESSIONS_CTE,
    VISITS_CTE,
    date_of,
    floor_div,
    gap_sessions_sql,
    to_millis,
    session_numbering_sql,
)

DAILY_SESSION_SUMMARY = f"""
WITH {SESSIONS_CTE}
SELECT {date_of("start_ms")} AS start_date, count(*) AS num_sessions,
       count(DISTINCT id) AS num_keys, CAST(sum(num_events) AS BIGINT) AS num_events,
       count(*) FILTER (num_events = 1) AS single_sessions, avg(duration_ms) AS mean_duration_ms,
       max(duration_ms) AS max_duration_ms
FROM sessions GROUP BY 1"""

LONGEST_SESSIONS = f"""
WITH {SESSIONS_CTE}
SELECT {date_of("start_ms")} AS start_date,
       CAST(row_number() OVER (PARTITION BY start_date
           ORDER BY duration_ms DESC, num_events DESC, start_ms, id) AS INTEGER) AS place,
       id, start_ms, duration_ms, num_events
FROM sessions QUALIFY place <= 10"""

CONCURRENT_SESSIONS = f"""
WITH {SESSIONS_CTE},
touched AS (
    SELECT 3600000 * unnest(generate_series(
        {floor_div("start_ms", 3_600_000)}, {floor_div("end_ms + 180000", 3_600_000)})) AS hour_ms
    FROM sessions
),
hours AS (SELECT hour_ms, count(*) AS num_sessions FROM touched GROUP BY hour_ms),
steps AS (
    SELECT start_ms AS at_ms, 1 AS step FROM sessions
    UNION ALL SELECT end_ms + 180001, -1 FROM sessions
    UNION ALL SELECT hour_ms, 0 FROM hours
),
levels AS (SELECT at_ms, CAST(sum(step) OVER (ORDER BY at_ms) AS BIGINT) AS level FROM steps)
SELECT hour_ms, num_sessions, level AS peak_open, at_ms AS peak_ms
FROM hours JOIN levels ON hour_ms = 3600000 * {floor_div("at_ms", 3_600_000)}
QUALIFY row_number() OVER (PARTITION BY hour_ms ORDER BY level DESC, at_ms) = 1"""

KEY_SESSION_PROFILE = f"""
WITH {SESSIONS_CTE},
days AS (SELECT id, count(DISTINCT {date_of("event_ms")}) AS active_days FROM kept GROUP BY id),
paused AS (
    SELECT *, lead(start_ms) OVER (PARTITION BY id ORDER BY start_ms) - end_ms AS pause
    FROM sessions
)
SELECT id, count(*) AS num_sessions, CAST(sum(num_events) AS BIGINT) AS num_events,
       CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms, max(duration_ms) AS max_duration_ms,
       active_days, avg(pause) AS mean_pause_ms,
       CAST(coalesce(sum(num_events) FILTER (pause IS NOT NULL), 0) AS BIGINT) AS overwritten_events
FROM paused JOIN days USING (id) GROUP BY id, active_days"""

RETURN_COHORTS = f"""
WITH {SESSIONS_CTE},
dated AS (
    SELECT id, {date_of("start_ms")} AS day, min(day) OVER (PARTITION BY id) AS cohort_date
    FROM sessions
),
sizes AS (SELECT cohort_date, count(DISTINCT id) AS size FROM dated GROUP BY cohort_date)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_later,
       count(DISTINCT id) AS num_keys, count(*) AS num_sessions, num_keys / size AS key_share
FROM dated JOIN sizes USING (cohort_date) GROUP BY cohort_date, day, size"""

SESSION_FUNNEL = f"""
WITH {VISITS_CTE},
viewed AS (
    SELECT *, min(event_ms) FILTER (event_type = 'view')
                  OVER (PARTITION BY id, session_no) AS view_ms
    FROM ({session_numbering_sql("visits", gap="21600000")})
),
clicked AS (
    SELECT *, min(event_ms) FILTER (event_type = 'click' AND event_ms > view_ms)
                  OVER (PARTITION BY id, session_no) AS click_ms
    FROM viewed
),
sessions AS (
    SELECT min(event_ms) AS start_ms, view_ms, click_ms,
           min(event_ms) FILTER (event_type = 'purchase' AND event_ms > click_ms) AS purchase_ms
    FROM clicked GROUP BY id, session_no, view_ms, click_ms
)
SELECT {date_of("start_ms")} AS start_date, count(*) AS num_sessions, count(view_ms) AS viewed,
       count(click_ms) AS clicked, count(purchase_ms) AS purchased
FROM sessions GROUP BY 1"""

SESSION_TRANSITIONS = f"""
WITH {VISITS_CTE},
paths AS (
    SELECT list(event_type ORDER BY event_ms, event_id, event_type NULLS FIRST) AS types,
           list(event_ms ORDER BY event_ms) AS times
    FROM ({session_numbering_sql("visits", gap="21600000")}) GROUP BY id, session_no
),
moves AS (
    SELECT 'entry' AS kind, NULL AS from_type, types[1] AS to_type, NULL AS wait_ms FROM paths
    UNION ALL
    SELECT 'exit', types[-1], NULL, NULL FROM paths
    UNION ALL
    SELECT 'step', types[n], types[n + 1], times[n + 1] - times[n]
    FROM (SELECT *, unnest(range(1, len(types))) AS n FROM paths)
)
SELECT kind, from_type, to_type, count(*) AS num_moves, avg(wait_ms) AS mean_wait_ms
FROM moves GROUP BY ALL"""

RETURN_CURVE = f"""
WITH {ARRIVALS_CTE},
clock AS (SELECT {to_millis("max(arrived_at)")} AS now_ms FROM session_events),
waits AS (
    SELECT lead(start_ms) OVER (PARTITION BY id ORDER BY start_ms) - end_ms AS pause,
           coalesce((pause + 3599999) // 3600000, (now_ms - end_ms) // 3600000) AS last_step
    FROM ({gap_sessions_sql("arrivals", "arrived_ms")}), clock
),
steps AS (
    SELECT step, count(*) AS at_risk, count(pause) FILTER (last_step = step) AS returned
    FROM (SELECT DISTINCT last_step AS step FROM waits WHERE last_step > 0)
    JOIN waits ON last_step >= step GROUP BY step
)
SELECT *, 1 - product(1 - returned / at_risk) OVER (ORDER BY step) AS share_returned FROM steps"""

TIMEOUT_SENSITIVITY = f"""
WITH {EVENTS_CTE},
limits AS (SELECT unnest([10, 30, 60, 180, 600, 1800, 3600]) AS limit_s),
tried AS (SELECT id, event_ms, limit_s FROM kept, limits),
sessions AS (
    SELECT limit_s, max(event_ms) - min(event_ms) AS duration_ms, count(*) AS n
    FROM ({session_numbering_sql("tried", gap="limit_s * 1000", by="limit_s, id")})
    GROUP BY limit_s, id, session_no
)
SELECT limit_s, count(n) AS num_sessions, count(*) FILTER (n = 1) AS single_sessions,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms,
       coalesce(max(n), 0) AS max_events,
       CAST(coalesce(sum(duration_ms + limit_s * 1000), 0) AS BIGINT) AS held_ms
FROM limits LEFT JOIN sessions USING (limit_s) GROUP BY limit_s"""

_VISIT_SESSIONS_CTE = f"""{VISITS_CTE},
labelled AS ({session_numbering_sql("visits", gap="21600000")}),
sessions AS (
    SELECT user_id, session_no, min(event_ms) AS start_ms, max(event_ms) AS end_ms
    FROM labelled GROUP BY ALL
)"""

FREQUENT_SESSION_PATHS = f"""
WITH RECURSIVE {_VISIT_SESSIONS_CTE},
followed AS (
    SELECT user_id, session_no, CAST([] AS VARCHAR[]) AS path, start_ms - 1 AS at_ms FROM sessions
    UNION ALL
    SELECT * FROM (
        SELECT user_id, session_no, list_append(path, event_type) AS longer, min(event_ms)
        FROM followed JOIN labelled USING (user_id, session_no)
        WHERE event_ms > at_ms AND event_type IS NOT NULL GROUP BY ALL
    )
    QUALIFY count(*) OVER (PARTITION BY longer)
        >= greatest(5, (SELECT count(*) / 500 FROM sessions))
)
SELECT path, count(*) AS num_sessions, count(DISTINCT user_id) AS num_users,
       count(*) / (SELECT count(*) FROM sessions) AS share
FROM followed WHERE len(path) > 0 GROUP BY path"""

PURCHASE_ATTRIBUTION = f"""
WITH {_VISIT_SESSIONS_CTE},
purchases AS (
    SELECT *, row_number() OVER () AS purchase FROM labelled
    WHERE event_type = 'purchase' AND isfinite(value)
),
touches AS (
    SELECT s.user_id, start_ms, value, s.session_no = p.session_no AS is_own,
           start_ms = min(start_ms) OVER w AS is_first, count(*) OVER w AS touches
    FROM purchases p JOIN sessions s ON s.user_id = p.user_id AND s.session_no <= p.session_no
    WHERE event_ms - end_ms <= 604800000 WINDOW w AS (PARTITION BY purchase)
)
SELECT user_id, start_ms, count(value) AS num_purchases,
       coalesce(sum(value) FILTER (is_first), 0) AS first_credit,
       coalesce(sum(value) FILTER (is_own), 0) AS last_credit,
       coalesce(sum(value / touches), 0) AS even_credit
FROM sessions LEFT JOIN touches USING (user_id, start_ms) GROUP BY ALL"""

TRIGGER_INTERVAL_COSTS = f"""
WITH {ARRIVALS_CTE},
ticked AS (
    SELECT *, CAST(floor(arrived_ms / (1000 * interval_s)) AS BIGINT) AS tick,
           180 // interval_s + 1 AS idle_ticks
    FROM (SELECT *, unnest([1, 10, 30, 60, 300]) AS interval_s FROM arrivals)
),
active AS (
    SELECT *, lag(tick) OVER w AS previous, lead(tick) OVER w AS next,
           max(tick) OVER (PARTITION BY interval_s) AS clock
    FROM (SELECT DISTINCT interval_s, idle_ticks, id, tick FROM ticked)
    WINDOW w AS (PARTITION BY interval_s, id ORDER BY tick)
),
upserts AS (
    SELECT interval_s, tick, previous IS NULL AS is_new,
           previous IS NULL OR tick - previous > idle_ticks AS opens
    FROM active
    UNION ALL
    SELECT interval_s, tick + idle_ticks, false, false FROM active
    WHERE tick + idle_ticks <= clock AND (next IS NULL OR next > tick + idle_ticks)
),
merges AS (
    SELECT interval_s, count(*) AS upserts, count(*) FILTER (opens) AS opened,
           sum(count(*) FILTER (is_new)) OVER (PARTITION BY interval_s ORDER BY tick)
               - count(*) FILTER (is_new) AS rows_before
    FROM upserts GROUP BY interval_s, tick
),
waits AS (
    SELECT interval_s, avg((tick + 1) * 1000 * interval_s - arrived_ms) AS mean_wait_ms
    FROM ticked GROUP BY interval_s
)
SELECT interval_s, CAST(sum(opened) AS BIGINT) AS num_sessions,
       CAST(sum(upserts) AS BIGINT) AS num_upserts, count(*) AS num_merges,
       max(upserts) AS peak_upserts, CAST(sum(rows_before) AS BIGINT) AS target_rows, mean_wait_ms
FROM merges JOIN waits USING (interval_s) GROUP BY interval_s, mean_wait_ms"""
