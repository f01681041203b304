WITH appended AS {{parts/orders_after_feed}}
FROM (
    WITH fact_orders AS (FROM appended)
    SELECT order_yyyymm, total_orders, monthly.revenue, avg_order_value,
           revenue_growth_rate, cumulative_revenue,
           order_yyyymm IN (SELECT order_year * 100 + order_month FROM {{parts/flat_feed}})
               AS touched
    FROM {{mart_monthly_revenue}} monthly JOIN {{mart_revenue_mom}} USING (order_yyyymm)
)
