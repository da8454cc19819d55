-- The references of the snapshot with the greatest date.
-- uses: read_registry_snapshots
SELECT reference_produit
FROM read_registry_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM registry_pages)
