SELECT cohort_month AS cohort_month_start, months_since_cohort, active_customers
FROM {{mart_cohort_retention}}
