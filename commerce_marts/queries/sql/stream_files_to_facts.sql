SELECT order_date, count(is_order) AS order_rows, count(*) - count(is_order) AS item_rows,
       fsum(order_total) AS revenue, fsum(quantity) AS units_sold
FROM (
    SELECT order_date, order_total, true AS is_order FROM {{parts/file_orders}}
    UNION ALL BY NAME
    SELECT order_date, quantity FROM {{parts/file_items}}
)
GROUP BY ALL
