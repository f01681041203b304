SELECT order_year, order_month, order_yyyymm, month_start AS order_month_start,
       count(DISTINCT order_id) AS total_orders, sum(amount)::DOUBLE AS revenue,
       avg(amount) AS avg_order_value, round(sum(amount) * 0.000001, 2)::DOUBLE AS revenue_millions
FROM {{parts/orders}}
GROUP BY ALL
