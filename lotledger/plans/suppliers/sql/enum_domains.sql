-- uses: allowed_values
SELECT
    category, field_position, field_name,
    array_to_string(kept, ',') AS value_list,
    len(kept)::INTEGER AS value_count
FROM allowed_values
