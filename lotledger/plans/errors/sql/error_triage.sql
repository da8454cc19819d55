-- uses: classified_log, pivot_relationships, extract_missing_lots
WITH lines AS (
    SELECT
        *,
        section = 'missing'
            AND row_id > min(row_id) OVER (PARTITION BY section, source_file, trace_id) AS later
    FROM classified_log
    WHERE section <> 'unclassified'
),
worded AS (
    SELECT row_id, relationship, string_agg(sentence, e',\n' ORDER BY link_no, piece_no) AS wording
    FROM pivot_relationships LEFT JOIN extract_missing_lots USING (row_id, relationship)
    GROUP BY ALL
)
SELECT
    row_id,
    coalesce(w.relationship, '') AS relationship,
    source_file,
    section,
    'DATA-QUALITY-' || l.trace_type AS trace_type,
    trace_number,
    if(later, '', trace_id) AS parent_id,
    l.trace_type AS parent_type,
    if(later, '', trace_number) AS parent_number,
    if(later, '', manufacturer) AS manufacturer,
    if(later, '', lot_number) AS lot_number,
    c_lot_number,
    c_item_code,
    c_quantity,
    if(section = 'missing', NULL, error_type) AS error_type,
    if(later, '', data_quality_type) AS data_quality_type,
    if(later, '', 'on going') AS error_status,
    if(later, '', strftime(error_date, '%Y / %m / %d')) AS time_since_error,
    coalesce(w.wording, '') AS wording
FROM lines l LEFT JOIN worded w USING (row_id)
