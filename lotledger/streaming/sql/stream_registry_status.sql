-- uses: read_registry_snapshots
SELECT
    ref_produits,
    min(snapshot_date) AS first_listed,
    max(snapshot_date) AS last_listed,
    count(snapshot_date) AS snapshots,
    CASE last_listed
        WHEN (SELECT max(snapshot_date) FROM read_registry_snapshots) THEN 'PRESENT'
        ELSE 'ABSENT'
    END AS status
FROM product_master LEFT JOIN read_registry_snapshots ON reference_produit = ref_produits
GROUP BY ref_produits
