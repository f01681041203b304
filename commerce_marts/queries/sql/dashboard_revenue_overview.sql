WITH monthly AS {{mart_monthly_revenue}}
SELECT m.order_yyyymm, m.total_orders, m.revenue, m.avg_order_value, revenue_growth_rate,
       active_customers, m.revenue / nullif(active_customers, 0) AS revenue_per_customer,
       (m.revenue - last_year.revenue) / nullif(last_year.revenue, 0) AS year_over_year_rate,
       sum(m.revenue) OVER (PARTITION BY m.order_year ORDER BY m.order_month)
           AS year_to_date_revenue
FROM monthly m
JOIN {{mart_revenue_mom}} USING (order_yyyymm)
JOIN {{v_monthly_active_customers}} USING (order_yyyymm)
LEFT JOIN monthly last_year ON last_year.order_yyyymm = m.order_yyyymm - 100
