-- uses: message_links
WITH pieces AS (
    SELECT
        *,
        unnest(split(link, ',')) AS piece,
        generate_subscripts(split(link, ','), 1)::INTEGER AS piece_no
    FROM message_links
),
lots AS (
    SELECT
        *,
        regexp_extract_all(piece, '[\pL\pN_]+') AS words,
        coalesce(
            [w FOR w IN words IF regexp_full_match(w, '[a-zA-Z]*Number[a-zA-Z]*')][1],
            [w FOR w IN words IF regexp_full_match(w, '[a-zA-Z]*Code[a-zA-Z]*')][1]
        ) AS lot_name,
        coalesce(
            nullif(regexp_extract(piece, 'Number[\pL\pN_]*[\s\pZ]*:[\s\pZ]*([^\s\pZ)]+)', 1), ''),
            regexp_extract(piece, 'Code[\pL\pN_]*[\s\pZ]*:[\s\pZ]*([^\s\pZ)]+)', 1)
        ) AS lot_value
    FROM pieces
)
SELECT
    row_id, link_no, piece_no, relationship, entity, lot_name, lot_value,
    lot_name || ' ' || lot_value || ' not found in ' || entity AS sentence
FROM lots JOIN error_log USING (error_message)
WHERE lot_name IS NOT NULL
