SELECT
    file_name,
    modified_at,
    CASE
        WHEN file_name ILIKE '%fournisseur%' THEN 'supplier'
        WHEN file_name ILIKE '%produit%' THEN 'product'
    END AS kind,
    file_name ILIKE '%.csv' AS is_csv
FROM landing_files
WHERE (modified_at AT TIME ZONE 'UTC')::DATE = DATE '2024-01-31'
