-- uses: template_values
SELECT
    nom_fournisseur,
    field_name,
    count(*) AS products,
    count(*) FILTER (regexp_matches(cell, '[^ ]')) AS filled_products,
    filled_products / products AS filled_share
FROM template_values
WHERE nom_fournisseur IS NOT NULL
GROUP BY nom_fournisseur, field_name
