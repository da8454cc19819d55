-- uses: merge_feed_rounds
WITH old_cells AS (
    FROM product_master
    UNPIVOT (old_value FOR column_name IN (COLUMNS(* EXCLUDE (ref_produits))))
),
new_cells AS (
    FROM merge_feed_rounds
    UNPIVOT (new_value FOR column_name IN (COLUMNS(* EXCLUDE (ref_produits))))
)
SELECT
    ref_produits, column_name, old_value, new_value,
    CASE
        WHEN ref_produits NOT IN (SELECT ref_produits FROM product_master) THEN 'inserted'
        WHEN old_value IS NULL THEN 'filled'
        ELSE 'overwritten'
    END AS change_type
FROM new_cells FULL JOIN old_cells USING (ref_produits, column_name)
WHERE old_value IS DISTINCT FROM new_value AND column_name NOT LIKE 'source_file%'
