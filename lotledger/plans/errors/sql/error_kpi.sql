-- uses: classified_log
SELECT
    source_file,
    'KPI-MONITORING' AS trace_type,
    row_number() OVER (
        PARTITION BY source_file ORDER BY parent_type, manufacturer, error_date, kpi_type
    ) AS trace_number,
    parent_type, manufacturer, error_date, kpi_type, error_count,
    'False' AS deactivated
FROM (
    SELECT
        source_file, trace_type AS parent_type, manufacturer, error_date, kpi_type,
        count(*) AS error_count
    FROM classified_log
    WHERE trace_type || manufacturer || error_message IS NOT NULL AND error_date IS NOT NULL
    GROUP BY ALL
)
