-- uses: upsert_product_base
SELECT
    coalesce(s.ref_produit, p.ref_produit) AS ref_produits,
    s.* EXCLUDE (row_id, modified_at, source_file, ref_produit),
    s.source_file AS source_file_fournisseur,
    p.*
FROM (
    SELECT DISTINCT ON (ref_produit) *
    FROM supplier_feed
    WHERE ref_produit IS NOT NULL
    ORDER BY modified_at DESC, source_file DESC, row_id DESC
) s
FULL JOIN upsert_product_base p ON s.ref_produit = p.ref_produit
