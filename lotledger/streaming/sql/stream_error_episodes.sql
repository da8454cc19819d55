-- uses: classified_log
SELECT
    manufacturer,
    min(error_date) AS first_day,
    max(error_date) AS last_day,
    count(*) AS error_rows
FROM (
    SELECT
        manufacturer,
        error_date,
        error_date - dense_rank() OVER (PARTITION BY manufacturer ORDER BY error_date)::INT AS run
    FROM classified_log
    WHERE manufacturer IS NOT NULL AND error_date IS NOT NULL
)
GROUP BY manufacturer, run
