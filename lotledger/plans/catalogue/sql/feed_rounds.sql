-- Walks through the deliveries one by one, remembering which feed is waiting.
WITH RECURSIVE deliveries AS MATERIALIZED (
    SELECT
        feed, modified_at, source_file,
        count(*) AS row_count,
        count(DISTINCT ref_produit) AS key_count,
        row_number() OVER (ORDER BY modified_at, source_file, feed) AS place
    FROM (
        SELECT 'supplier' AS feed, modified_at, source_file, ref_produit FROM supplier_feed
        UNION ALL SELECT 'product', modified_at, source_file, ref_produit FROM product_feed
    )
    GROUP BY feed, modified_at, source_file
),
walk AS (
    SELECT 0::BIGINT AS place, 0::BIGINT AS round_no, NULL::VARCHAR AS waiting
    UNION ALL
    SELECT d.place, round_no + (waiting IS NULL)::INTEGER, if(waiting <> feed, NULL, feed)
    FROM walk JOIN deliveries d ON d.place = walk.place + 1
)
SELECT
    feed, modified_at, source_file, round_no,
    bool_or(waiting IS NULL) OVER (PARTITION BY round_no) AS is_merged,
    row_count, key_count
FROM deliveries JOIN walk USING (place)
