WITH stored_orders AS (
    SELECT object_key, count(*) AS order_rows, count(DISTINCT order_date[:7]) AS months_written
    FROM {{parts/file_orders}}
    GROUP BY ALL
), stored_items AS (
    SELECT object_key, count(*) AS item_rows FROM {{parts/file_items}} GROUP BY ALL
)
SELECT object_key, status, if(status = 'ok', len(elements), 0) AS orders_read,
       coalesce(order_rows, 0) AS order_rows, coalesce(item_rows, 0) AS item_rows,
       coalesce(months_written, 0) AS months_written
FROM {{parts/validated_files}}
LEFT JOIN stored_orders USING (object_key)
LEFT JOIN stored_items USING (object_key)
