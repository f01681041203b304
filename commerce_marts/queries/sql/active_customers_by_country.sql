SELECT order_yyyymm, customer_country, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) / count(DISTINCT customer_id) AS orders_per_customer,
       count(DISTINCT customer_id) / max(overall.active_customers) AS customer_share
FROM {{parts/orders}} JOIN {{v_monthly_active_customers}} overall USING (order_yyyymm)
WHERE customer_id IS NOT NULL
GROUP BY order_yyyymm, customer_country
