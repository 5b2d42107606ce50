"""Independent DuckDB reference queries for validating the results of the corpus jobs."""

SHARED_LINE_REMOVAL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
           FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def _assignment_cte(turn: int) -> str:
    return f"""
assigned{turn} AS (
    SELECT place, vec_id, cluster, CAST(sum((x - c) * (x - c)) AS BIGINT) AS distance
    FROM components JOIN centroids{turn} USING (axis) GROUP BY place, vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance, cluster) = 1
)"""


def _iteration_ctes(turn: int) -> str:
    return f"""{_assignment_cte(turn)},
centroids{turn + 1} AS (
    SELECT cluster, axis, coalesce(mean, c) AS c FROM centroids{turn} LEFT JOIN (
        SELECT cluster, axis, CAST(floor(sum(x) / count(*)) AS BIGINT) AS mean
        FROM components JOIN assigned{turn} USING (place) GROUP BY ALL
    ) USING (cluster, axis)
)"""


EMBEDDING_CLUSTERS = f"""
WITH kept AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS vector,
           row_number() OVER (ORDER BY sha256('1:' || vec_id), vector) - 1 AS place
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
components AS (
    SELECT place, vec_id, generate_subscripts(vector, 1) AS axis,
           CAST(unnest(vector) AS BIGINT) AS x
    FROM kept
),
centroids0 AS (SELECT CAST(place AS INT) AS cluster, axis, x AS c FROM components WHERE place < 16),
{",".join(map(_iteration_ctes, range(3)))}, {_assignment_cte(3)},
digests AS (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids3 GROUP BY cluster
)
SELECT vec_id, cluster, distance,
       CAST(sum(distance) OVER (PARTITION BY cluster) AS BIGINT) AS cluster_inertia,
       CAST(sum(distance) OVER () AS BIGINT) AS inertia, centroid_sha256
FROM assigned3 JOIN digests USING (cluster)
"""
