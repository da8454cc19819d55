-- The enum columns of the templates with the values that they keep.
SELECT category, field_position, field_name, [cell FOR cell IN allowed[:13] IF cell <> ''] AS kept
FROM template_spec
WHERE field_type = 'enum' AND len(kept) > 0
