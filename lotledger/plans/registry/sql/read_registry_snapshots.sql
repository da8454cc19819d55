-- uses: usable_pages
SELECT snapshot_date, reference_produit, count(*) AS listings
FROM (
    SELECT snapshot_date, unnest(page ->> '$.data[*].ReferenceProduit') AS reference_produit
    FROM usable_pages
)
WHERE reference_produit IS NOT NULL
GROUP BY ALL
