SELECT * EXCLUDE (row_id, modified_at, source_file), source_file
FROM product_feed
WHERE ref_produit IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ref_produit ORDER BY modified_at DESC, source_file DESC, row_id DESC
) = 1
