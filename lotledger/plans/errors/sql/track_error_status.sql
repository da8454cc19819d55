-- uses: numbered_uploads
SELECT
    series,
    trace_id,
    count(DISTINCT source_file) OVER of_record AS uploads,
    min(upload_time) OVER of_record AS first_seen,
    upload_time AS last_seen,
    error_message,
    if(next_time IS NULL, 'on going', 'resolved') AS error_status,
    next_time AS resolved_at
FROM error_log JOIN numbered_uploads USING (source_file)
WHERE trace_id IS NOT NULL
WINDOW of_record AS (PARTITION BY series, trace_id)
QUALIFY row_number() OVER (of_record ORDER BY upload_no DESC, row_id) = 1
