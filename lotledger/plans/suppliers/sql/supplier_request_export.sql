-- uses: type_categories, template_values
WITH requested AS (
    SELECT nom_fournisseur, ref_produits, unnest(categories) AS category
    FROM product_master JOIN type_categories USING (type_de_produit)
    WHERE status = 'ABSENT' AND nom_fournisseur IS NOT NULL
),
templates AS (SELECT category, list(field_name) AS headers FROM template_spec GROUP BY category),
filled AS (
    SELECT
        nom_fournisseur, category, ref_produits,
        list_has_all(headers, ['TraceType', 'TraceNumber']) AS is_traced,
        list_contains(headers, 'Deactivated') AS has_flag,
        map_from_entries(list((field_name, if(list_contains(headers, field_name), cell, NULL))))
            AS cells
    FROM requested
    JOIN templates USING (category)
    JOIN template_values USING (ref_produits, nom_fournisseur)
    GROUP BY nom_fournisseur, category, ref_produits, headers
)
SELECT
    nom_fournisseur, category, ref_produits,
    regexp_replace(nom_fournisseur, '[/\\]', '-', 'g') AS folder,
    CASE
        WHEN NOT is_traced THEN NULL
        WHEN category = 'TLC' THEN 'PRODUIT-AGEC'
        WHEN category = 'EA' THEN 'PRODUIT-Meuble'
        ELSE 'PRODUIT-' || category
    END AS trace_type,
    if(
        is_traced,
        row_number() OVER (PARTITION BY nom_fournisseur, category ORDER BY ref_produits),
        NULL
    ) AS trace_number,
    cells['Entreprise'] AS entreprise,
    cells['NomProduit'] AS nom_produit,
    cells['PaysConfectionFinition'] AS pays_confection_finition,
    cells['RetailerReference'] AS retailer_reference,
    cells['Marque'] AS marque,
    cells['ReferenceProduit'] AS reference_produit,
    cells['URLPhotoProduit'] AS url_photo_produit,
    cells['SubstancesDangereuses'] AS substances_dangereuses,
    cells['EmballageRecyclabilite'] AS emballage_recyclabilite,
    cells['EmballageSubstancesDangereuses'] AS emballage_substances_dangereuses,
    cells['InformationsSupplementaires'] AS informations_supplementaires,
    cells['EAN'] AS ean,
    cells['Collection'] AS collection,
    cells['Description'] AS description,
    cells['Commentaires'] AS commentaires,
    if(has_flag AND (is_traced OR list_max(map_values(cells)) <> ''), 'false', NULL) AS deactivated
FROM filled
