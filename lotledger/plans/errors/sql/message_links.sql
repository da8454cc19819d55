-- The links of every distinct missing-relationship message.
-- uses: classified_messages
SELECT
    error_message,
    link_no::INTEGER AS link_no,
    link,
    split_part(link, ' (', 1) AS relationship,
    regexp_extract(
        relationship, '(?:^|[^\pL\pN_])([A-Z]+(?:-[A-Z]+)*)(?:[^\pL\pN_]|$)', 1
    ) AS entity
FROM (
    SELECT error_message, unnest(links) AS link, generate_subscripts(links, 1) AS link_no
    FROM (
        SELECT
            error_message,
            regexp_extract_all(
                error_message, '[\pL\pN_]+(-[\pL\pN_]+)?->[\pL\pN_]+(-[\pL\pN_]+)? \([^)]+\)'
            ) AS links
        FROM classified_messages
        WHERE section = 'missing'
    )
)
