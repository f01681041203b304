WITH appended AS {{parts/orders_after_feed}},
earlier AS {{mart_cohort_retention}},
later AS (WITH fact_orders AS (FROM appended) FROM {{mart_cohort_retention}})
SELECT cohort_month, months_since_cohort, coalesce(earlier.active_customers, 0) AS active_before,
       coalesce(later.active_customers, 0) AS active_after
FROM earlier FULL JOIN later USING (cohort_month, months_since_cohort)
