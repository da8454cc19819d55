-- uses: latest_references
SELECT
    reference_produit,
    count(ref_produits) AS candidates,
    min(ref_produits) AS suggested_ref,
    first(nom_fournisseur ORDER BY ref_produits) AS nom_fournisseur
FROM latest_references
LEFT JOIN product_master
    ON nullif(ltrim(upper(trim(reference_produit, ' ')), '0'), '')
        = ltrim(upper(trim(ref_produits, ' ')), '0')
WHERE reference_produit NOT IN (SELECT ref_produits FROM product_master)
GROUP BY reference_produit
