-- uses: message_links
WITH RECURSIVE rules (step, trace_type, guard, find, replacement) AS (
    VALUES
    (1, 'MALTERIE-REC', 'MALTERIE-OF->trace', 'TypeFlux', 'C.PredecesseurTypeFlux'),
    (2, 'MALTERIE-REC', 'MALTERIE-OF->trace', 'NumeroFlux', 'C.PredecesseurNumeroFlux'),
    (3, 'MALTERIE-REC', 'MALTERIE-OF->trace', 'CelluleDestination', 'C.PredecesseurCelluleOrigine'),
    (1, 'MALTERIE-OF', 'trace->', 'C.PredecesseurCelluleOrigine', 'CelluleDestination'),
    (2, 'MALTERIE-OF', 'trace->', 'C.Predecesseur', ''),
    (3, 'MALTERIE-OF', '->trace', 'TypeFlux', 'C.PredecesseurTypeFlux'),
    (4, 'MALTERIE-OF', '->trace', 'NumeroFlux', 'C.PredecesseurNumeroFlux'),
    (5, 'MALTERIE-OF', '->trace', 'CelluleDestination', 'C.PredecesseurCelluleOrigine'),
    (1, 'MALTERIE-EXP', 'trace->MALTERIE-OF', 'C.PredecesseurCelluleOrigine', 'CelluleDestination'),
    (2, 'MALTERIE-EXP', 'trace->MALTERIE-OF', 'C.Predecesseur', ''),
    (3, 'MALTERIE-EXP', 'BRASSERIE-REC->trace', 'NumeroBL', 'BonLivraison'),
    (1, 'BRASSERIE-REC', 'trace->MALTERIE-EXP', 'BonLivraison', 'NumeroBL'),
    (2, 'BRASSERIE-REC', 'BRASSERIE-OF->trace', 'NumeroLotReception', 'C.NumeroLotSource'),
    (1, 'BRASSERIE-OF', 'trace->BRASSERIE-REC', 'C.NumeroLotSource', 'NumeroLotReception '),
    (2, 'BRASSERIE-OF', 'trace->BRASSERIE-OF', 'C.NumeroLotSource', 'NumeroLotProduction'),
    (3, 'BRASSERIE-OF', 'BRASSERIE-COND->trace', 'NumeroLotProduction',
        'NumeroLotProductionSource '),
    (4, 'BRASSERIE-OF', 'BRASSERIE-OF->trace', 'NumeroLotProduction', 'C.NumeroLotSource'),
    (1, 'BRASSERIE-COND', '', 'NumeroLotProductionSource', 'NumeroLotProduction')
),
rewritten AS (
    SELECT
        row_id, link_no, relationship, link, trace_type,
        1 AS step,
        nullif(regexp_extract(link, '\(.*?\)'), '') AS fields
    FROM brewery_log JOIN message_links USING (error_message)
    UNION ALL
    SELECT
        row_id, link_no, relationship, link, trace_type,
        step + 1,
        if(contains(link, guard), replace(fields, find, replacement), fields)
    FROM rewritten JOIN rules USING (trace_type, step)
)
SELECT row_id, link_no, relationship, coalesce(arg_max(fields, step), 'None') AS fields
FROM rewritten
GROUP BY ALL
