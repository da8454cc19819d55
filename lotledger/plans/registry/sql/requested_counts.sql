-- The stored supplier report with its hand-typed request count as a number.
SELECT
    *,
    if(
        regexp_full_match(trim(nombre_produit_sollicite, ' '), '[+-]?[0-9]{1,9}'),
        TRY_CAST(nombre_produit_sollicite AS BIGINT),
        NULL
    ) AS requested
FROM supplier_report
