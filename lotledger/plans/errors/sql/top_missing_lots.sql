-- uses: extract_missing_lots
SELECT
    manufacturer,
    row_number() OVER (
        PARTITION BY manufacturer ORDER BY count(DISTINCT trace_id) DESC, entity, lot_value
    )::INTEGER AS place,
    entity,
    lot_value,
    count(DISTINCT trace_id) AS records
FROM extract_missing_lots JOIN error_log USING (row_id)
WHERE lot_value <> '' AND manufacturer || trace_id IS NOT NULL
GROUP BY manufacturer, entity, lot_value
QUALIFY place <= 10
