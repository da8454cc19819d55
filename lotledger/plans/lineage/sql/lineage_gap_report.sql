-- uses: classified_messages, message_links, rewrite_link_fields
WITH lines AS (
    SELECT
        *,
        section = 'missing'
            AND row_id > min(row_id) OVER (PARTITION BY section, source_file, trace_id) AS later
    FROM brewery_log JOIN classified_messages USING (error_message)
    WHERE section <> 'unclassified'
),
sentences AS (
    SELECT
        row_id, relationship, link_no,
        'Absence ' || entity || CASE
            WHEN relationship
                IN ('MALTERIE-OF->trace', 'MALTERIE-EXP->trace', 'BRASSERIE-OF->trace')
                THEN ' aval dont un '
            WHEN relationship LIKE '%trace->%' THEN ' amont dont '
            ELSE ' aval dont '
        END || fields AS sentence
    FROM brewery_log
    JOIN message_links USING (error_message)
    JOIN rewrite_link_fields USING (row_id, link_no, relationship)
),
worded AS (
    SELECT row_id, relationship, string_agg(sentence, e',\n' ORDER BY link_no) AS wording
    FROM sentences
    GROUP BY ALL
)
SELECT
    row_id,
    coalesce(w.relationship, '') AS relationship,
    source_file,
    section,
    if(later, '', trace_id) AS trace_id,
    trace_type,
    trace_number,
    if(later, '', COLUMNS([
        'site', 'created_at', 'error_code', 'type_flux', 'numero_flux', 'cellule_destination',
        'numero_bl', 'bon_livraison', 'numero_lot_reception', 'numero_lot_production',
        'numero_lot_production_source'
    ])),
    COLUMNS('^c_'),
    if(section = 'missing', NULL, error_type) AS error_type,
    coalesce(w.wording, '') AS wording
FROM lines LEFT JOIN worded w USING (row_id)
