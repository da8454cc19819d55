-- uses: numbered_uploads
WITH listed AS (
    SELECT DISTINCT series, upload_no, trace_id
    FROM error_log JOIN numbered_uploads USING (source_file)
    WHERE trace_id IS NOT NULL
),
records AS (SELECT series, trace_id, list(upload_no) AS listed_in FROM listed GROUP BY ALL),
states AS (
    SELECT
        source_file, series, upload_no,
        upload_no IN listed_in AS now,
        upload_no - 1 IN listed_in AS before,
        upload_no = list_min(listed_in) AS is_first
    FROM numbered_uploads LEFT JOIN records USING (series)
)
SELECT
    source_file, series, upload_no,
    count(*) FILTER (now) AS open_records,
    count(*) FILTER (is_first) AS new_records,
    count(*) FILTER (now AND before) AS carried_records,
    count(*) FILTER (now AND NOT before AND NOT is_first) AS reopened_records,
    count(*) FILTER (before AND NOT now) AS resolved_records
FROM states
GROUP BY ALL
