"""DuckDB reference queries for the jobs in ``lines``."""

from lulltrack.plans.shared_sql import TRIGGERS_CTE, WORDS_CTE, gap_sessions_sql

LINES_TO_EVENTS = f"""
WITH {WORDS_CTE}
SELECT line_id, CAST(word_no AS INTEGER) AS token_no, id AS session_id, event_ms AS time_ms
FROM words"""

VALIDATE_LINES = """
SELECT feed_id,
       CASE WHEN line IS NULL THEN 'null_line' WHEN arrived_at IS NULL THEN 'null_time'
            WHEN replace(line, ' ', '') = '' THEN 'blank' ELSE 'ok' END AS status,
       count(*) AS num_rows, count(*) - count(DISTINCT line_id) AS num_repeats
FROM raw_lines GROUP BY 1, 2"""

BACKFILL_SESSIONS_ON_TRIGGERS = f"""
WITH {WORDS_CTE}, {TRIGGERS_CTE},
firings AS (SELECT DISTINCT fired_ms FROM fired),
batches AS (
    SELECT a.fired_ms AS batch_ms, b.fired_ms AS due_ms
    FROM (SELECT fired_ms, fired_ms + 180000 AS deadline_ms FROM firings) a
    ASOF LEFT JOIN firings b ON a.deadline_ms < b.fired_ms
),
batched AS (
    SELECT id, batch_ms, due_ms, count(*) AS n, min(event_ms) AS lo, max(event_ms) AS hi
    FROM words ASOF JOIN batches ON event_ms <= batch_ms GROUP BY ALL
),
marked AS (
    SELECT *, CASE WHEN batch_ms > lag(due_ms) OVER (PARTITION BY id ORDER BY batch_ms)
                   THEN 1 ELSE 0 END AS opens
    FROM batched
)
SELECT id, min(lo) AS start_ms, max(hi) - min(lo) AS duration_ms,
       CAST(sum(n) AS BIGINT) AS num_events, arg_max_null(due_ms, batch_ms) AS expired_ms
FROM (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY batch_ms) AS session_no FROM marked)
GROUP BY id, session_no"""

LINKED_KEY_SESSIONS = f"""
WITH RECURSIVE {WORDS_CTE},
visitors AS (SELECT id FROM words WHERE id <> '' GROUP BY id HAVING count(DISTINCT feed_id) <= 4),
members AS (SELECT DISTINCT line_id, id FROM words JOIN visitors USING (id)),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM members a JOIN members b USING (line_id)),
reach(id, root) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, root FROM reach JOIN links ON id = a
),
labels AS (SELECT id AS member, min(root) AS group_id FROM reach GROUP BY id),
sizes AS (SELECT group_id, count(*) AS group_keys FROM labels GROUP BY group_id),
grouped AS (SELECT group_id AS id, event_ms FROM words JOIN labels ON id = member)
SELECT group_id, group_keys, start_ms, duration_ms, num_events
FROM ({gap_sessions_sql("grouped")}) JOIN sizes ON id = group_id"""
