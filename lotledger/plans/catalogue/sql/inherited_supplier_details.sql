-- Stacks the master, as round 0, under each closed round's last supplier rows. Each layer knows the
-- supplier so far, and each detail comes from the highest layer that has it.
-- uses: feed_rounds
WITH staged AS (
    SELECT supplier_feed.* EXCLUDE (row_id, source_file, modified_at), round_no
    FROM supplier_feed JOIN feed_rounds USING (modified_at, source_file)
    WHERE feed = 'supplier' AND is_merged AND ref_produit IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY round_no, ref_produit ORDER BY modified_at DESC, source_file DESC, row_id DESC
    ) = 1
),
layers AS (
    SELECT
        ref_produits AS ref_produit,
        COLUMNS('^(nom|type)_fournisseur$|^localisation$|^usine$|contact'),
        0 AS round_no
    FROM product_master
    UNION ALL BY NAME SELECT * FROM staged
),
attributed AS (
    SELECT
        * EXCLUDE (nom_fournisseur),
        arg_max(nom_fournisseur, round_no) OVER (PARTITION BY ref_produit ORDER BY round_no)
            AS former_supplier,
        arg_max(nom_fournisseur, round_no) OVER (PARTITION BY ref_produit) AS last_supplier
    FROM layers
),
details AS (
    UNPIVOT attributed
    ON COLUMNS(* EXCLUDE (ref_produit, round_no, former_supplier, last_supplier))
    INTO NAME column_name VALUE kept_value
)
SELECT
    ref_produit AS ref_produits,
    column_name,
    kept_value,
    former_supplier,
    last_supplier AS nom_fournisseur
FROM details
QUALIFY round_no = max(round_no) OVER (PARTITION BY ref_produit, column_name)
    AND former_supplier != last_supplier
