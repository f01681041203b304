SELECT order_year, order_month,
       count(*) FILTER (origin = 'old order') AS order_rows_before,
       count(*) FILTER (origin = 'new order') AS order_rows_added,
       count(*) FILTER (origin = 'old item') AS item_rows_before,
       count(*) FILTER (origin = 'new item') AS item_rows_added,
       fsum(order_total) AS revenue_after
FROM (
    SELECT 'old order' AS origin, order_year, order_month, order_total FROM {{parts/orders}}
    UNION ALL SELECT 'new order', order_year, order_month, order_total FROM {{parts/flat_feed}}
    UNION ALL SELECT 'old item', order_year, order_month, NULL FROM {{parts/items}}
    UNION ALL SELECT 'new item', order_year, order_month, NULL FROM {{explode_order_items}}
)
GROUP BY ALL
