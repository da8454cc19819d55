SELECT
    *,
    present_products / nullif(present_products + absent_products, 0) AS coverage,
    row_number() OVER by_absences AS priority,
    sum(absent_products) OVER by_absences / nullif(sum(absent_products) OVER (), 0) AS running_share
FROM (
    SELECT
        nom_fournisseur,
        count(ref_produit) AS total_products,
        count(*) FILTER (status = 'ABSENT') AS absent_products,
        count(*) FILTER (status = 'PRESENT') AS present_products
    FROM product_master
    WHERE nom_fournisseur IS NOT NULL
    GROUP BY ALL
)
WINDOW by_absences AS (ORDER BY absent_products DESC, nom_fournisseur)
