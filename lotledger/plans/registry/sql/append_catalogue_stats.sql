-- uses: reconcile_catalogue, requested_counts
WITH totals AS (
    SELECT
        count(*) AS products,
        count(DISTINCT nom_fournisseur) AS suppliers,
        sum((status = 'PRESENT')::INTEGER)::BIGINT AS present,
        sum((status = 'ABSENT')::INTEGER)::BIGINT AS absent
    FROM reconcile_catalogue
)
SELECT * FROM stats_history
UNION ALL
SELECT
    DATE '2024-01-31', products, suppliers, present, absent,
    printf('%.2f%%', ((100000 * present // products + 5) // 10) / 100),
    printf('%.2f%%', ((100000 * absent // products + 5) // 10) / 100),
    (SELECT coalesce(sum(requested), 0)::BIGINT FROM requested_counts)
FROM totals
