-- uses: classified_messages
SELECT
    log_name,
    regexp_replace(error_message, '[0-9]+', '#', 'g') AS pattern,
    count(*) AS error_rows,
    count(DISTINCT trace_id) AS records,
    count(DISTINCT source_file) AS uploads,
    arg_min(error_message, row_id) AS example
FROM (
    SELECT 'error_log' AS log_name, * FROM error_log
    UNION ALL BY NAME SELECT 'brewery_log' AS log_name, * FROM brewery_log
)
JOIN classified_messages USING (error_message)
WHERE section = 'unclassified'
GROUP BY ALL
