-- uses: classified_log
WITH counted AS (SELECT * FROM classified_log WHERE manufacturer || error_message IS NOT NULL),
levels AS (
    SELECT 'both' AS level, manufacturer, kpi_type, trace_id FROM counted
    UNION ALL SELECT 'manufacturer', manufacturer, '', trace_id FROM counted
    UNION ALL SELECT 'kpi_type', '', kpi_type, trace_id FROM counted
    UNION ALL SELECT 'all', '', '', trace_id FROM counted
)
SELECT level, manufacturer, kpi_type, count(*) AS error_rows, count(DISTINCT trace_id) AS records
FROM levels
GROUP BY ALL
