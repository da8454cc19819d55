-- uses: classified_log
SELECT
    trace_type AS parent_type, manufacturer, error_date, kpi_type,
    count(*) AS error_count,
    max(uploaded_at) AS last_uploaded_at
FROM classified_log
WHERE trace_type || manufacturer || error_message IS NOT NULL AND error_date IS NOT NULL
GROUP BY ALL
