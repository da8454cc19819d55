WITH delivered AS (
    SELECT 'supplier' AS feed, row_id, ref_produit, source_file, modified_at FROM supplier_feed
    UNION ALL SELECT 'product', row_id, ref_produit, source_file, modified_at FROM product_feed
)
SELECT *
FROM delivered own
WHERE ref_produit IS NOT NULL AND NOT EXISTS (
    FROM delivered other
    WHERE other.ref_produit = own.ref_produit
        AND other.feed <> own.feed
        AND abs(epoch_us(other.modified_at) - epoch_us(own.modified_at)) <= 72 * 3600e6
)
