"""DuckDB SQL reference queries for the jobs in ``tables``."""

from lulltrack.plans.shared_sql import (
    ARRIVALS_CTE,
    TRIGGERS_CTE,
    SESSION_TABLE_CTE,
    UPDATES_CTE,
    date_of,
)

_QUALIFY_LATEST_PER_ID = (
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC NULLS LAST) = 1"
)

UPSERT_SESSIONS = f"""
WITH {SESSION_TABLE_CTE},
sound AS (
    SELECT DISTINCT id, duration_ms, CAST(num_events AS BIGINT) AS num_events, expired
    FROM staged_updates WHERE duration_ms >= 0 AND num_events >= 0 AND expired IS NOT NULL
),
accepted AS (SELECT * FROM sound QUALIFY id IS NULL OR count(*) OVER (PARTITION BY id) = 1)
SELECT *, CASE WHEN id IN (SELECT id FROM stored) THEN 'updated' ELSE 'inserted' END AS outcome
FROM accepted
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN accepted USING (id)"""

REBUILD_TABLE_FROM_UPDATES = f"""
WITH {UPDATES_CTE}
SELECT id, batch_id, duration_ms, num_events, expired FROM updates {_QUALIFY_LATEST_PER_ID}"""

EXPIRE_IDLE_SESSIONS = f"""
WITH {SESSION_TABLE_CTE}, {TRIGGERS_CTE},
due AS (SELECT * FROM session_state WHERE deadline_ms < (SELECT min(fired_ms) FROM fired))
SELECT *, false AS closed_now FROM stored ANTI JOIN due USING (id)
UNION ALL
SELECT id, end_ms - start_ms, num_events, true, true FROM due"""

OPEN_SESSION_AUDIT = """
SELECT id,
       CASE WHEN s.id IS NULL THEN 'no_state' WHEN t.id IS NULL THEN 'no_row'
            WHEN expired THEN 'marked_expired'
            WHEN s.num_events <> t.num_events OR end_ms - start_ms <> duration_ms
                THEN 'totals_differ'
            ELSE 'ok' END AS status,
       CAST(s.num_events AS BIGINT) AS state_events, end_ms - start_ms AS state_duration_ms,
       CAST(t.num_events AS BIGINT) AS table_events, duration_ms AS table_duration_ms
FROM session_state s FULL JOIN session_table t USING (id)
WHERE s.id IS NOT NULL OR NOT expired"""

ARCHIVE_EXPIRED_SESSIONS = f"""
WITH {SESSION_TABLE_CTE}, {UPDATES_CTE}, {TRIGGERS_CTE},
latest AS (SELECT * FROM (FROM updates UNION ALL BY NAME FROM stored) {_QUALIFY_LATEST_PER_ID})
SELECT id, duration_ms, num_events, expired, fired_ms AS changed_ms,
       expired AND (fired_ms IS NULL OR (SELECT max(fired_ms) FROM fired) - fired_ms > 86400000)
           AS archived
FROM latest LEFT JOIN fired USING (batch_id)"""

SESSION_TABLE_AS_OF = f"""
WITH {SESSION_TABLE_CTE}, {UPDATES_CTE},
counted AS (
    SELECT updates.* FROM updates JOIN trigger_log USING (batch_id)
    WHERE fired_at <= TIMESTAMPTZ '2025-03-07 00:00:00+00'
)
SELECT id, batch_id, duration_ms, num_events, expired
FROM (FROM counted UNION ALL BY NAME FROM stored) {_QUALIFY_LATEST_PER_ID}"""

SESSION_TABLE_CHANGE_FEED = f"""
WITH {SESSION_TABLE_CTE}, {UPDATES_CTE}
SELECT batch_id, id, CASE WHEN row_number() OVER w = 1 THEN 'insert' ELSE 'update' END AS kind,
       duration_ms, num_events, expired, lag(duration_ms) OVER w AS old_duration_ms,
       lag(num_events) OVER w AS old_num_events, lag(expired) OVER w AS old_expired
FROM (FROM updates UNION ALL BY NAME FROM stored)
WINDOW w AS (PARTITION BY id ORDER BY batch_id NULLS FIRST)
QUALIFY batch_id IS NOT NULL"""

SESSION_HISTORY_FROM_UPDATES = f"""
WITH {UPDATES_CTE},
marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(expired) OVER w
                        OR (NOT expired AND num_events <= lag(num_events) OVER w)
                   THEN 1 ELSE 0 END AS begins
    FROM updates WINDOW w AS (PARTITION BY id ORDER BY batch_id)
)
SELECT id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       arg_max(duration_ms, batch_id) AS duration_ms, arg_max(num_events, batch_id) AS num_events,
       CASE WHEN arg_max(expired, batch_id) THEN 'expired'
            WHEN session_no < max(session_no) OVER (PARTITION BY id) THEN 'lost'
            ELSE 'open' END AS ending
FROM (SELECT *, sum(begins) OVER (PARTITION BY id ORDER BY batch_id) AS session_no FROM marked)
GROUP BY id, session_no"""

VALIDATE_UPDATE_LOG = """
WITH compared AS (
    SELECT *, coalesce(NOT lag(expired) OVER w, false) AS is_open,
           lag(num_events) OVER w AS old_events, lag(duration_ms) OVER w AS old_duration
    FROM (SELECT *, count(*) AS copies FROM session_updates GROUP BY ALL)
    WINDOW w AS (PARTITION BY id ORDER BY batch_id)
)
SELECT batch_id, id,
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN expired AND NOT is_open THEN 'expiry_without_session'
            WHEN expired AND (num_events <> old_events OR duration_ms <> old_duration)
                THEN 'expiry_changed_totals'
            WHEN NOT expired AND is_open AND num_events <= old_events THEN 'count_not_rising'
            WHEN NOT expired AND is_open AND duration_ms < old_duration THEN 'duration_fell'
            WHEN copies > 1 THEN 'written_twice' END AS problem,
       copies
FROM compared WHERE problem IS NOT NULL"""

EVENTS_WITH_TABLE_STATE = f"""
WITH {ARRIVALS_CTE}, {SESSION_TABLE_CTE}, {UPDATES_CTE}, {TRIGGERS_CTE},
visible AS (
    SELECT DISTINCT id, fired_ms, max(batch_id) OVER (PARTITION BY id ORDER BY fired_ms) AS batch_id
    FROM updates JOIN fired USING (batch_id)
),
seen AS (
    SELECT a.*, batch_id
    FROM arrivals a ASOF LEFT JOIN visible v ON a.id = v.id AND arrived_ms >= fired_ms
)
SELECT event_id, seen.id, arrived_ms, seen.batch_id,
       coalesce(u.duration_ms, s.duration_ms) AS duration_ms,
       coalesce(u.num_events, s.num_events) AS num_events, coalesce(u.expired, s.expired) AS expired
FROM seen LEFT JOIN updates u USING (id, batch_id) LEFT JOIN stored s ON s.id = seen.id"""

ERASE_KEYS = """
SELECT store, id, batch_id, duration_ms, CAST(num_events AS BIGINT) AS num_events, expired
FROM (
    SELECT 'log' AS store, id, batch_id, duration_ms, num_events, expired FROM session_updates
    UNION ALL SELECT 'table', id, NULL, duration_ms, num_events, expired FROM session_table
    UNION ALL SELECT 'state', id, NULL, end_ms - start_ms, num_events, false FROM session_state
) ANTI JOIN (SELECT id FROM key_labels WHERE automated) USING (id)"""

PUBLISH_SESSION_TABLE = f"""
WITH {UPDATES_CTE}, {TRIGGERS_CTE}, {SESSION_TABLE_CTE},
dated AS (SELECT *, {date_of("fired_ms")} AS day FROM updates JOIN fired USING (batch_id)),
editions AS (SELECT DISTINCT day AS edition_date FROM dated)
SELECT edition_date, id, batch_id, duration_ms, num_events, expired
FROM editions JOIN (FROM dated UNION ALL BY NAME FROM stored) ON day ISNULL OR day <= edition_date
QUALIFY row_number() OVER (PARTITION BY edition_date, id ORDER BY batch_id DESC NULLS LAST) = 1"""
