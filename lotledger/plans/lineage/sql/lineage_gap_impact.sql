-- uses: message_links
WITH RECURSIVE feeds AS (
    SELECT a.trace_id AS source, b.trace_id AS target
    FROM brewery_log a JOIN brewery_log b
        ON a.type_flux = b.c_predecesseur_type_flux
        AND a.numero_flux = b.c_predecesseur_numero_flux
        AND a.cellule_destination = b.c_predecesseur_cellule_origine
    UNION
    SELECT a.trace_id, b.trace_id
    FROM brewery_log a JOIN brewery_log b ON a.numero_bl = b.bon_livraison
    UNION
    SELECT a.trace_id, b.trace_id
    FROM (
        SELECT trace_id, unnest([numero_lot_reception, numero_lot_production]) AS lot
        FROM brewery_log
    ) a
    JOIN (
        SELECT trace_id, unnest([c_numero_lot_source, numero_lot_production_source]) AS lot
        FROM brewery_log
    ) b USING (lot)
),
reached (trace_id, hops, nearest_gap) USING KEY (trace_id) AS (
    SELECT DISTINCT trace_id, 0::BIGINT, trace_id
    FROM brewery_log JOIN message_links USING (error_message)
    WHERE relationship LIKE 'trace->%' AND trace_id IS NOT NULL
    UNION ALL
    SELECT target, min(hops) + 1, min(nearest_gap)
    FROM reached JOIN feeds ON source = trace_id
    WHERE target NOT IN (SELECT trace_id FROM recurring.reached)
    GROUP BY target
)
SELECT
    *,
    EXISTS (
        FROM brewery_log l WHERE l.trace_id = reached.trace_id AND trace_type = 'BRASSERIE-COND'
    ) AS is_packed
FROM reached
