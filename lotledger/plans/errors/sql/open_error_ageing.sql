-- uses: classified_log, numbered_uploads
WITH still_open AS (
    SELECT
        manufacturer,
        data_quality_type,
        if(error_date <= DATE '2024-01-31', DATE '2024-01-31' - error_date, NULL) AS age
    FROM classified_log JOIN numbered_uploads USING (source_file)
    WHERE next_time IS NULL AND trace_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY row_id) = 1
)
SELECT
    manufacturer,
    data_quality_type,
    CASE
        WHEN age > 90 THEN 'over 90'
        WHEN age > 30 THEN '31-90'
        WHEN age > 7 THEN '8-30'
        WHEN age >= 0 THEN '0-7'
        ELSE 'unknown'
    END AS age_band,
    count(*) AS records,
    max(age)::INTEGER AS oldest_days
FROM still_open
WHERE manufacturer IS NOT NULL
GROUP BY ALL
