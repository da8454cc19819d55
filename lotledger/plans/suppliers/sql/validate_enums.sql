-- uses: allowed_values, template_values, supplier_request_export
SELECT category, ref_produits, field_name, nom_fournisseur, cell
FROM (SELECT category, ref_produits FROM supplier_request_export)
JOIN template_values USING (ref_produits)
JOIN (
    SELECT DISTINCT ON (category, field_name) * FROM allowed_values ORDER BY field_position
) USING (category, field_name)
WHERE trim(cell, ' ') <> '' AND NOT list_contains(kept, cell)
