-- Walks outwards from the originals, so that it never enters a loop.
-- uses: classified_log
WITH RECURSIVE steps AS (
    SELECT
        trace_id,
        arg_min(regexp_extract(error_message, 'TR_[A-Za-z0-9]+'), row_id) AS duplicate_of
    FROM classified_log
    WHERE section IN ('logical', 'perfect')
        AND trace_id IS NOT NULL
        AND regexp_matches(error_message, 'TR_[A-Za-z0-9]+')
    GROUP BY trace_id
),
rooted AS (
    SELECT trace_id, duplicate_of AS root_id, 1::BIGINT AS hops
    FROM steps
    WHERE duplicate_of NOT IN (SELECT trace_id FROM steps)
    UNION ALL
    SELECT s.trace_id, root_id, hops + 1 FROM rooted r JOIN steps s ON s.duplicate_of = r.trace_id
)
SELECT trace_id, duplicate_of, root_id, hops, root_id IS NULL AS in_loop
FROM steps LEFT JOIN rooted USING (trace_id)
