SELECT order_yyyymm, month_start AS order_month_start, count(customer_id) AS active_customers
FROM {{parts/visits}}
GROUP BY ALL
