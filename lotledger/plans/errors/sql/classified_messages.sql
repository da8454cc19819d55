-- Every distinct message of both logs with its error type, section and classes.
SELECT
    error_message,
    regexp_replace(
        replace(error_message, 'Duplicate with', 'Perfect Duplicate with'),
        'Duplicate value of field .*?TR_', 'Logical Duplicate with TR_', 'g'
    ) AS error_type,
    CASE
        WHEN error_type LIKE 'Logical Duplicate with%' THEN 'logical'
        WHEN error_type LIKE 'Perfect Duplicate with%' THEN 'perfect'
        WHEN error_type LIKE 'Missing relationship%' THEN 'missing'
        ELSE 'unclassified'
    END AS section,
    CASE
        WHEN error_type LIKE '%PAIRING->trace%' THEN 'no_prod_in_pairing'
        WHEN error_type LIKE '%trace ->PRODUCTION%' THEN 'no_prod_in_prod'
        WHEN error_type LIKE '%trace ->MATERIAL-RECEPTION%' THEN 'mat-rec_not-found'
        WHEN error_type LIKE '%PRODUCTION->trace%' THEN 'rec_no_prod'
        WHEN error_type LIKE '%Duplicate%' THEN 'Duplicates'
        ELSE 'not defined'
    END AS data_quality_type,
    if(error_type LIKE '%Missing%', 'Missing Relationship', 'Duplicate') AS kpi_type
FROM (SELECT error_message FROM error_log UNION SELECT error_message FROM brewery_log)
