-- uses: extract_missing_lots
WITH waiting AS (
    SELECT entity, lot_value, count(DISTINCT trace_id) AS waiting_records
    FROM extract_missing_lots JOIN error_log USING (row_id)
    WHERE relationship LIKE 'trace->%' AND lot_name LIKE '%Number%' AND lot_value <> ''
    GROUP BY ALL
)
SELECT
    entity, lot_value, waiting_records,
    count(DISTINCT trace_id) AS source_records,
    min(trace_id) AS first_source,
    if(source_records > 0, 'source rejected', 'source not in log') AS cause
FROM waiting LEFT JOIN error_log ON trace_type = entity AND lot_number = lot_value
GROUP BY entity, lot_value, waiting_records
