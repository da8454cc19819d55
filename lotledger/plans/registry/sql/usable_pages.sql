-- The pages that answered 200 with a JSON object that has a data array.
SELECT *
FROM (SELECT *, TRY_CAST(body AS JSON) AS page FROM registry_pages WHERE http_status = 200)
WHERE json_type(page, '$.data') = 'ARRAY'
