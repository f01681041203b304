-- The landed files with their status, and whether any element mentions items.
SELECT object_key, elements, list_contains(seen, 'items') AS has_items, CASE
    WHEN NOT is_json THEN 'invalid_json'
    WHEN len(elements) = 0 THEN 'no_orders'
    WHEN NOT list_has_all(seen, ['order_id', 'order_timestamp']) THEN 'missing_fields'
    ELSE 'ok'
END AS status
FROM (SELECT *, flatten([json_keys(e) FOR e IN elements]) AS seen FROM {{parts/parsed_files}})
