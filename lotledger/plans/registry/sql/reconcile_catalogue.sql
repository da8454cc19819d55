-- uses: latest_references
SELECT
    ref_produits,
    nom_fournisseur,
    m.status AS previous_status,
    if(ref_produits IN (FROM latest_references), 'PRESENT', 'ABSENT') AS status
FROM product_master m
