SELECT
    file_name,
    modified_at,
    first(file_name) OVER same_bytes AS first_file,
    first(modified_at) OVER same_bytes AS first_modified_at
FROM landing_files
WHERE octet_length(content) > 0
WINDOW same_bytes AS (PARTITION BY content ORDER BY modified_at, file_name)
QUALIFY row_number() OVER same_bytes > 1
