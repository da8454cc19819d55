-- uses: reconcile_catalogue, requested_counts
WITH counts AS (
    SELECT
        m.nom_fournisseur,
        count(ref_produit) AS total,
        count(*) FILTER (r.status = 'ABSENT') AS absent,
        count(*) FILTER (r.status = 'PRESENT') AS present
    FROM product_master m JOIN reconcile_catalogue r USING (ref_produits)
    WHERE m.nom_fournisseur IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM supplier_report ANTI JOIN counts USING (nom_fournisseur)
UNION ALL
SELECT nom_fournisseur, id, total, absent, present, nombre_produit_sollicite, total - requested
FROM counts JOIN requested_counts USING (nom_fournisseur)
UNION ALL
SELECT
    nom_fournisseur,
    (SELECT greatest(max(id), 0) FROM supplier_report)
        + row_number() OVER (ORDER BY nom_fournisseur),
    total, absent, present, NULL, total
FROM counts ANTI JOIN supplier_report USING (nom_fournisseur)
