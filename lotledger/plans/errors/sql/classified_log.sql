-- The error log with each row's classes and its day.
-- uses: classified_messages
SELECT
    l.*,
    m.* EXCLUDE (error_message),
    TRY_CAST(regexp_extract(created_at, '^\d{4}-\d\d-\d\d') AS DATE) AS error_date
FROM error_log l
JOIN classified_messages m ON l.error_message IS NOT DISTINCT FROM m.error_message
