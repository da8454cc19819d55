-- uses: classified_log
WITH days AS (
    SELECT manufacturer, error_date, count(DISTINCT trace_id) AS records
    FROM classified_log
    WHERE manufacturer || trace_id IS NOT NULL AND error_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.manufacturer, d.error_date, d.records,
    count(e.records) AS active_days,
    avg(e.records) AS baseline,
    active_days >= 3 AND d.records >= 5 AND d.records > 2 * baseline AS is_spike
FROM days d
LEFT JOIN days e ON e.manufacturer = d.manufacturer AND d.error_date - e.error_date BETWEEN 1 AND 14
GROUP BY d.manufacturer, d.error_date, d.records
