-- uses: usable_pages
WITH counted AS (
    SELECT
        page_id,
        page_id = max(page_id) OVER (PARTITION BY snapshot_date, fetch_id, page_no) AS is_last,
        if(
            json_type(page, '$.numberOfElements') LIKE '%BIGINT',
            TRY_CAST(page ->> '$.numberOfElements' AS BIGINT),
            NULL
        ) AS size,
        json_array_length(page, '$.data') AS elements
    FROM usable_pages
)
SELECT
    snapshot_date,
    fetch_id,
    count(*) AS answers,
    count(*) FILTER (is_last IS NULL) AS failed_answers,
    max(size) FILTER (is_last) AS announced,
    coalesce(sum(elements) FILTER (is_last), 0)::BIGINT AS received,
    (announced = received) IS TRUE AS is_complete
FROM registry_pages LEFT JOIN counted USING (page_id)
GROUP BY snapshot_date, fetch_id
