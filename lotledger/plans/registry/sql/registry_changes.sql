-- uses: read_registry_snapshots, snapshot_steps
WITH held_now AS (
    SELECT snapshot_date, reference_produit, previous_date
    FROM snapshot_steps JOIN read_registry_snapshots USING (snapshot_date)
    WHERE previous_date IS NOT NULL
),
held_before AS (
    SELECT s.snapshot_date, reference_produit, previous_date
    FROM snapshot_steps s JOIN read_registry_snapshots r ON r.snapshot_date = previous_date
),
changes AS (
    SELECT *, 'added' AS change_type FROM (FROM held_now EXCEPT FROM held_before)
    UNION ALL SELECT *, 'removed' FROM (FROM held_before EXCEPT FROM held_now)
)
SELECT changes.*, ref_produits IS NOT NULL AS in_master, nom_fournisseur
FROM changes LEFT JOIN product_master ON ref_produits = reference_produit
