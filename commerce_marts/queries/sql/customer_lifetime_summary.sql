WITH runs AS (
    SELECT *, max(if(came_last_month, NULL, month_start))
                  OVER (PARTITION BY customer_id ORDER BY month_start) AS run_start
    FROM {{parts/visits}}
), counted AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders FROM {{parts/orders}} GROUP BY ALL
)
SELECT customer_id, min(order_yyyymm) AS first_yyyymm, max(order_yyyymm) AS last_yyyymm,
       count(*)::INT AS active_months,
       max(date_diff('month', run_start, month_start) + 1)::INT AS longest_streak,
       (count(DISTINCT run_start) - 1)::INT AS comebacks,
       total_orders, sum(amount)::DOUBLE AS revenue
FROM runs JOIN counted USING (customer_id)
GROUP BY ALL
