-- uses: type_categories
WITH delivered AS (
    SELECT DISTINCT ON (ref_produit) ref_produit AS ref_produits, type_de_produit AS feed_type
    FROM product_feed
    WHERE type_de_produit IS NOT NULL
    ORDER BY modified_at DESC, source_file DESC, row_id DESC
)
SELECT
    ref_produits,
    m.type_de_produit AS stored_type,
    feed_type,
    coalesce(array_to_string(s.categories, ','), '') AS stored_categories,
    coalesce(array_to_string(f.categories, ','), '') AS feed_categories,
    (stored_categories <> feed_categories AND status = 'ABSENT' AND nom_fournisseur IS NOT NULL)
        IS TRUE AS affects_export
FROM product_master m
JOIN delivered USING (ref_produits)
JOIN type_categories f ON f.type_de_produit = feed_type
LEFT JOIN type_categories s ON s.type_de_produit = m.type_de_produit
WHERE m.type_de_produit IS DISTINCT FROM feed_type
