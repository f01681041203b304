WITH fact_orders AS {{flatten_order_documents}}
SELECT month_start AS order_month_start, count(*) AS active_customers,
       count(*) FILTER (came_last_month) AS retained_customers,
       count(*) FILTER (NOT comes_next_month) AS lost_next_month,
       avg((NOT comes_next_month)::INT) AS forward_churn_rate
FROM {{parts/visits}}
WHERE customer_id IS NOT NULL
GROUP BY ALL
