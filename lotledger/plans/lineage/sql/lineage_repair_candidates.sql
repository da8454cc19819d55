WITH numbers AS (
    SELECT
        *,
        regexp_replace(
            upper(regexp_replace(number, '[^A-Za-z0-9]', '', 'g')), '(^|[A-Z])0+', '\1', 'g'
        ) AS loose
    FROM (
        SELECT
            trace_id,
            unnest(['flow', 'delivery', 'lot', 'lot', 'flow', 'delivery', 'lot', 'lot']) AS family,
            unnest([true, true, true, true, false, false, false, false]) AS is_declared,
            unnest([
                numero_flux, numero_bl, numero_lot_reception, numero_lot_production,
                c_predecesseur_numero_flux, bon_livraison, c_numero_lot_source,
                numero_lot_production_source
            ]) AS number
        FROM brewery_log
    )
),
declared AS (SELECT DISTINCT family, number, loose FROM numbers WHERE is_declared AND loose <> ''),
dangling AS (SELECT * FROM numbers ANTI JOIN declared USING (family, number) WHERE NOT is_declared)
SELECT
    family,
    c.number AS cited_number,
    d.number AS declared_number,
    count(DISTINCT trace_id) AS citing_records
FROM dangling c JOIN declared d USING (family, loose)
GROUP BY ALL
