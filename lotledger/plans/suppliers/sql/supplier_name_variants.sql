-- Compares every pair. DuckDB's edit distance counts bytes, so edits are spelt out by character.
WITH names AS (
    SELECT
        nom_fournisseur AS name,
        regexp_replace(lower(nom_fournisseur), '[^\pL\p{Nd}]', '', 'g') AS plain,
        count(ref_produits) AS products
    FROM (
        SELECT nom_fournisseur, ref_produits FROM product_master
        UNION ALL SELECT nom_fournisseur, NULL FROM supplier_report
    )
    GROUP BY nom_fournisseur
),
forms AS (
    SELECT
        *,
        [plain[:i - 1] || plain[i + 1:] FOR i IN generate_series(1, length(plain))] AS shortened
    FROM names
    WHERE regexp_matches(plain, '\pL')
)
SELECT
    a.name AS name_a,
    b.name AS name_b,
    (a.plain <> b.plain)::INTEGER AS edits,
    a.products AS products_a,
    b.products AS products_b
FROM forms a JOIN forms b ON a.name < b.name
WHERE a.plain IN b.shortened
    OR b.plain IN a.shortened
    OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)])
