-- uses: type_categories, supplier_request_export
SELECT
    ref_produits, nom_fournisseur, type_de_produit,
    CASE
        WHEN nom_fournisseur IS NULL THEN 'no_supplier'
        WHEN type_de_produit IS NULL THEN 'no_type'
        WHEN categories = [] THEN 'no_category'
        ELSE 'no_template'
    END AS reason
FROM product_master LEFT JOIN type_categories USING (type_de_produit)
WHERE status = 'ABSENT' AND ref_produits NOT IN (SELECT ref_produits FROM supplier_request_export)
