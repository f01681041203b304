SELECT order_year * 100 + order_month AS order_yyyymm, count(*) AS order_rows,
       count(DISTINCT order_id) AS total_orders,
       fsum(order_total) AS revenue, favg(order_total) AS avg_order_value
FROM {{parts/flat_feed}}
GROUP BY ALL
