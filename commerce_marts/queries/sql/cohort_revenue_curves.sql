WITH cells AS (
    SELECT cohort_month, months_since_cohort, count(*) AS customers,
           coalesce(sum(amount), 0) AS amount
    FROM {{parts/visits}}
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT cohort_month, months_since_cohort, max(customers) OVER so_far AS cohort_size,
       amount::DOUBLE AS revenue, (sum(amount) OVER so_far)::DOUBLE AS cumulative_revenue,
       cumulative_revenue / cohort_size AS revenue_per_customer
FROM cells
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY months_since_cohort)
