SELECT cohort_month, months_since_cohort, count(*) AS active_customers
FROM {{parts/visits}}
WHERE customer_id IS NOT NULL
GROUP BY ALL
