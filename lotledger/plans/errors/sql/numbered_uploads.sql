-- Each upload with its place in its series.
SELECT
    *,
    row_number() OVER in_series AS upload_no,
    lead(upload_time) OVER in_series AS next_time
FROM (
    SELECT
        source_file,
        array_to_string(split(source_file, '_')[:3], '_') AS series,
        min(uploaded_at) AS upload_time
    FROM error_log
    GROUP BY source_file
)
WINDOW in_series AS (PARTITION BY series ORDER BY upload_time, source_file)
