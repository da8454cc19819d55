SELECT *
FROM (
    SELECT
        ref_produits, ean_uvc, nom_fournisseur,
        CASE
            WHEN NOT regexp_full_match(ean_uvc, '[0-9]{8}|[0-9]{12,14}') THEN 'bad_format'
            WHEN list_sum([
                (ascii(ean_uvc[-place]) - 48) * if(place % 2 = 0, 3, 1)
                FOR place IN generate_series(1, length(ean_uvc))
            ]) % 10 <> 0 THEN 'bad_check_digit'
            WHEN count(*) OVER (PARTITION BY ean_uvc) > 1 THEN 'shared'
        END AS problem,
        count(*) OVER (PARTITION BY ean_uvc) AS products_with_code
    FROM product_master
    WHERE ean_uvc IS NOT NULL
)
WHERE problem IS NOT NULL
