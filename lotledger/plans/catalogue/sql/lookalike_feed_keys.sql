SELECT
    f.ref_produit,
    feed,
    count(DISTINCT row_id) AS feed_rows,
    count(DISTINCT ref_produits) AS candidates,
    min(ref_produits) AS suggested_ref,
    first(nom_fournisseur ORDER BY ref_produits) AS nom_fournisseur
FROM (
    SELECT 'supplier' AS feed, row_id, ref_produit FROM supplier_feed
    UNION ALL SELECT 'product', row_id, ref_produit FROM product_feed
) f
JOIN product_master
    ON nullif(ltrim(upper(trim(f.ref_produit, ' ')), '0'), '')
        = ltrim(upper(trim(ref_produits, ' ')), '0')
WHERE f.ref_produit NOT IN (SELECT ref_produits FROM product_master)
GROUP BY f.ref_produit, feed
