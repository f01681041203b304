SELECT month_start AS order_month_start, count(*) AS active_customers,
       count(*) FILTER (NOT comes_next_month) AS churned_customers,
       avg((NOT comes_next_month)::INT) AS churn_rate
FROM {{parts/visits}}
GROUP BY ALL
