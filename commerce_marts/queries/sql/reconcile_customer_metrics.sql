SELECT order_yyyymm, count(customer_id) AS active_customers, count(customer_id) AS cohort_sum,
       count(*) FILTER (came_last_month) AS stayed_forward,
       count(customer_id) FILTER (came_last_month) AS retained_backward,
       bool_or(came_last_month AND customer_id IS NULL)::INT AS guest_carryover, true AS consistent
FROM {{parts/visits}}
GROUP BY order_yyyymm
