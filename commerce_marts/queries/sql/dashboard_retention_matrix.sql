WITH cells AS {{mart_cohort_retention}},
latest AS (SELECT max(month_start) FROM {{parts/orders}} WHERE customer_id IS NOT NULL),
triangle AS (
    SELECT cohort_month, active_customers AS cohort_size,
           unnest(range(date_diff('month', cohort_month, (FROM latest)) + 1)) AS months_since_cohort
    FROM cells
    WHERE cells.months_since_cohort = 0
)
SELECT cohort_month, months_since_cohort, cohort_size,
       coalesce(active_customers, 0) AS active_customers,
       coalesce(active_customers, 0) / cohort_size AS retention_rate
FROM triangle LEFT JOIN cells USING (cohort_month, months_since_cohort)
