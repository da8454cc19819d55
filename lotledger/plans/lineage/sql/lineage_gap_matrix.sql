-- uses: message_links
SELECT *, gaps / sum(gaps) OVER (PARTITION BY site) AS site_share
FROM (
    SELECT
        site, trace_type, relationship,
        if(relationship LIKE '%trace->%', 'amont', 'aval') AS direction,
        count(DISTINCT trace_id) AS records,
        count(DISTINCT (trace_id, link)) AS gaps
    FROM brewery_log JOIN message_links USING (error_message)
    WHERE site || trace_type || trace_id IS NOT NULL
    GROUP BY ALL
)
