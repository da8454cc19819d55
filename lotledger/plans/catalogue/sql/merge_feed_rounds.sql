-- Stacks the master, as round 0, and each closed round's last rows, and reads the stack downwards.
-- uses: feed_rounds
WITH delivered AS (
    SELECT 'supplier' AS feed, * FROM supplier_feed
    UNION ALL BY NAME SELECT 'product' AS feed, * FROM product_feed
),
staged AS (
    SELECT delivered.*, round_no
    FROM delivered JOIN feed_rounds USING (feed, modified_at, source_file)
    WHERE is_merged AND ref_produit IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed, round_no, ref_produit
        ORDER BY modified_at DESC, source_file DESC, row_id DESC
    ) = 1
),
layers AS (
    SELECT *, 0 AS round_no FROM product_master
    UNION ALL BY NAME
    SELECT
        * EXCLUDE (feed, row_id, modified_at, ref_produit, source_file),
        staged.ref_produit AS ref_produits,
        if(feed = 'product', staged.ref_produit, NULL) AS ref_produit,
        if(feed = 'product', staged.source_file, NULL) AS source_file,
        if(feed = 'supplier', staged.source_file, NULL) AS source_file_fournisseur
    FROM staged
)
SELECT arg_max(COLUMNS(* EXCLUDE (round_no)), round_no)
FROM (
    SELECT * REPLACE (
        if(round_no = min(round_no) OVER (PARTITION BY ref_produits), type_de_produit, NULL)
            AS type_de_produit
    )
    FROM layers
)
GROUP BY ref_produits
