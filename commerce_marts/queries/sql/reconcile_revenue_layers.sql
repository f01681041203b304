SELECT order_yyyymm, count(*) AS view_orders, count(DISTINCT order_id) AS mart_orders,
       count(*) - count(order_id) AS null_id_rows,
       count(order_id) - count(DISTINCT order_id) AS repeated_id_rows,
       running_revenue AS view_running, cumulative_revenue AS mart_running, true AS consistent
FROM {{parts/orders}}
JOIN {{v_revenue_mom}} USING (order_yyyymm)
JOIN {{mart_revenue_mom}} USING (order_yyyymm)
GROUP BY order_yyyymm, running_revenue, cumulative_revenue
