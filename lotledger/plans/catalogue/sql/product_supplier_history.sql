WITH kept AS (
    SELECT DISTINCT ON (ref_produit, modified_at) ref_produit, modified_at, nom_fournisseur
    FROM supplier_feed
    WHERE ref_produit || nom_fournisseur IS NOT NULL
    ORDER BY source_file DESC, row_id DESC
),
changes AS (
    FROM kept
    QUALIFY nom_fournisseur IS DISTINCT FROM
        lag(nom_fournisseur) OVER (PARTITION BY ref_produit ORDER BY modified_at)
)
SELECT
    ref_produit,
    row_number() OVER in_time AS version_no,
    nom_fournisseur,
    modified_at AS valid_from,
    lead(modified_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY ref_produit ORDER BY modified_at)
