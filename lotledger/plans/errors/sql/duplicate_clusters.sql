-- uses: classified_log
WITH RECURSIVE ties AS (
    SELECT trace_id AS a, unnest(regexp_extract_all(error_message, 'TR_[A-Za-z0-9]+')) AS b
    FROM classified_log
    WHERE section IN ('logical', 'perfect') AND trace_id IS NOT NULL
),
edges AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reach AS (
    SELECT a AS origin, a AS id FROM edges GROUP BY a HAVING a <= min(b)
    UNION
    SELECT origin, b FROM reach JOIN edges ON a = id WHERE b > origin
)
SELECT
    id AS trace_id,
    min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size,
    id IN (SELECT trace_id FROM error_log WHERE trace_id IS NOT NULL) AS in_log
FROM reach
GROUP BY id
