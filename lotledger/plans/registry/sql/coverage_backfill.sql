-- uses: read_registry_snapshots, snapshot_steps
SELECT
    *,
    printf('%.2f%%', ((100000 * present_products // products + 5) // 10) / 100)
        AS pourcentage_prime,
    present_products - lag(present_products) OVER in_time AS present_change
FROM (
    SELECT
        m.snapshot_date,
        nom_fournisseur,
        count(*) AS products,
        count(listings) AS present_products
    FROM (
        SELECT
            ref_produits,
            nom_fournisseur,
            unnest((SELECT list(snapshot_date) FROM snapshot_steps)) AS snapshot_date
        FROM product_master
        WHERE nom_fournisseur IS NOT NULL
    ) m
    LEFT JOIN read_registry_snapshots r
        ON r.snapshot_date = m.snapshot_date AND reference_produit = ref_produits
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY nom_fournisseur ORDER BY snapshot_date)
