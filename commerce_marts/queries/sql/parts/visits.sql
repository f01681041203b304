-- One row per customer and month with orders. Guests have a null customer_id.
WITH visits AS (
    SELECT customer_id, month_start, order_yyyymm, sum(amount) AS amount
    FROM {{parts/orders}}
    GROUP BY ALL
)
SELECT v.*,
       min(other.month_start) AS cohort_month,
       date_diff('month', min(other.month_start), v.month_start) AS months_since_cohort,
       bool_or(other.month_start = v.month_start - INTERVAL 1 MONTH) AS came_last_month,
       bool_or(other.month_start = v.month_start + INTERVAL 1 MONTH) AS comes_next_month
FROM visits v
JOIN visits other ON other.customer_id IS NOT DISTINCT FROM v.customer_id
GROUP BY v.customer_id, v.month_start, v.order_yyyymm, v.amount
