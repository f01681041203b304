WITH fact_orders AS {{ingest_files_to_order_facts}},
fact_order_items AS {{ingest_files_to_item_facts}},
newcomers AS (
    SELECT cohort_month AS order_month_start, max(active_customers) AS new_customers
    FROM {{mart_cohort_retention}}
    GROUP BY ALL
), leaders AS (
    SELECT order_year, order_month,
           first(category ORDER BY category_revenue DESC, category) AS top_category
    FROM {{mart_category_sales_monthly}}
    WHERE category IS NOT NULL AND category_revenue IS NOT NULL
    GROUP BY ALL
)
SELECT order_yyyymm, total_orders, monthly.revenue, avg_order_value, revenue_growth_rate,
       cumulative_revenue, active_customers, churn_rate,
       coalesce(new_customers, 0) AS new_customers, top_category
FROM {{mart_monthly_revenue}} monthly
JOIN {{mart_revenue_mom}} USING (order_yyyymm, order_month_start)
JOIN {{mart_monthly_churn}} USING (order_month_start)
LEFT JOIN newcomers USING (order_month_start)
LEFT JOIN leaders USING (order_year, order_month)
