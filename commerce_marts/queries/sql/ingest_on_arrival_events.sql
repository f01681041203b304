SELECT order_year, order_month, count(is_order) AS order_rows,
       count(*) - count(is_order) AS item_rows,
       fsum(order_total) AS revenue, fsum(line_total) AS item_revenue
FROM (
    SELECT object_key, order_year, order_month, order_total, true AS is_order
    FROM {{parts/file_orders}}
    UNION ALL BY NAME
    SELECT object_key, order_year, order_month, line_total FROM {{parts/file_items}}
) SEMI JOIN {{parts/announcements}} USING (object_key)
GROUP BY ALL
