SELECT 'stg_fact_orders' AS model, count(*) AS row_count, fsum(order_total) AS control_total
FROM fact_orders
UNION ALL
SELECT 'stg_fact_order_items', count(*), fsum(line_total) FROM fact_order_items
UNION ALL
SELECT 'mart_monthly_revenue', count(*), fsum(revenue) FROM {{mart_monthly_revenue}}
UNION ALL
SELECT 'mart_revenue_mom', count(*), fsum(cumulative_revenue) FROM {{mart_revenue_mom}}
UNION ALL
SELECT 'mart_category_sales_monthly', count(*), fsum(category_revenue)
FROM {{mart_category_sales_monthly}}
UNION ALL
SELECT 'mart_cohort_retention', count(*), fsum(active_customers) FROM {{mart_cohort_retention}}
UNION ALL
SELECT 'mart_monthly_churn', count(*), fsum(churned_customers) FROM {{mart_monthly_churn}}
UNION ALL
VALUES ('starter_first', 2, 1), ('starter_second', 1, 1)
