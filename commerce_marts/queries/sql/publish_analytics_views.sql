SELECT 'v_fact_orders_base' AS view_name, count(*) AS row_count,
       'order_id,customer_customer_id,customer_country,customer_segment,sales_channel,'
       || 'payment_method,payment_status,currency,order_total,order_year,order_month,'
       || 'order_year_int,order_month_int,order_yyyymm,order_month_start' AS column_names,
       fsum(order_total) AS control_total
FROM {{v_fact_orders_base}}
UNION ALL
SELECT 'v_monthly_revenue', count(*),
       'order_year,order_month,order_yyyymm,orders,raw_revenue,revenue_millions,avg_order_value',
       fsum(orders)
FROM {{v_monthly_revenue}}
UNION ALL
SELECT 'v_revenue_mom', count(*),
       'order_yyyymm,revenue,revenue_change,revenue_growth_rate,running_revenue',
       fsum(revenue_growth_rate)
FROM {{v_revenue_mom}}
UNION ALL
SELECT 'v_category_sales_monthly', count(*),
       'order_year,order_month,category,category_revenue,units_sold', fsum(units_sold)
FROM {{v_category_sales_monthly}}
UNION ALL
SELECT 'v_monthly_active_customers', count(*),
       'order_yyyymm,order_month_start,active_customers', fsum(active_customers)
FROM {{v_monthly_active_customers}}
UNION ALL
SELECT 'v_cohort_retention', count(*),
       'cohort_month_start,months_since_cohort,active_customers', fsum(active_customers)
FROM {{v_cohort_retention}}
UNION ALL
SELECT 'v_monthly_churn', count(*),
       'order_month_start,active_customers,churned_customers,churn_rate', fsum(churned_customers)
FROM {{v_monthly_churn}}
