SELECT month_start AS order_month_start, count(customer_id) AS active_customers,
       count(customer_id) FILTER (came_last_month) AS retained_customers,
       count(customer_id) FILTER (NOT came_last_month) AS churned_customers,
       avg((NOT came_last_month)::INT) FILTER (customer_id IS NOT NULL) AS churn_rate
FROM {{parts/visits}}
GROUP BY ALL
