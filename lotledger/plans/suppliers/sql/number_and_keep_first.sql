SELECT DISTINCT ON (nom_fournisseur, ref_produit) *
FROM (
    SELECT
        row_id, nom_fournisseur, ref_produit,
        row_number() OVER (PARTITION BY nom_fournisseur ORDER BY modified_at, source_file, row_id)
            AS trace_number,
        source_file
    FROM supplier_feed
    WHERE nom_fournisseur IS NOT NULL
)
ORDER BY trace_number
