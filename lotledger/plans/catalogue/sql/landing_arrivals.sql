SELECT
    (modified_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
    count(*) FILTER (upper(file_name) LIKE '%FOURNISSEUR%') AS supplier_files,
    count(*) FILTER (regexp_matches(upper(file_name), 'FOURNISSEUR|PRODUIT')) - supplier_files
        AS product_files,
    count(*) - supplier_files - product_files AS unknown_files,
    count(*) FILTER (file_name ILIKE '%.csv') AS csv_files,
    sum(octet_length(content))::BIGINT AS total_bytes,
    supplier_files > 0 AND product_files > 0 AS both_kinds
FROM landing_files
GROUP BY arrival_date
