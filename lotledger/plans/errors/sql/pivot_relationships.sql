-- uses: message_links
WITH links AS (
    SELECT row_id, link_no, link, relationship
    FROM error_log JOIN message_links USING (error_message)
),
numbered AS (
    SELECT relationship, row_number() OVER (ORDER BY min((row_id, link_no)))::INTEGER AS column_no
    FROM links
    GROUP BY relationship
)
SELECT row_id, relationship, column_no, string_agg(link, e',\n' ORDER BY link_no) AS cell
FROM links JOIN numbered USING (relationship)
GROUP BY ALL
