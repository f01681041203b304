WITH visits AS (SELECT * FROM {{parts/visits}} WHERE customer_id IS NOT NULL),
moves AS (
    SELECT month_start, amount,
           CASE WHEN months_since_cohort = 0 THEN 'new'
                WHEN came_last_month THEN 'retained'
                ELSE 'returned' END AS movement
    FROM visits
    UNION ALL
    SELECT month_start + INTERVAL 1 MONTH, NULL, 'lapsed'
    FROM visits
    WHERE NOT comes_next_month AND month_start < (SELECT max(month_start) FROM visits)
)
SELECT strftime(month_start, '%Y%m')::INT AS order_yyyymm, movement, count(*) AS customers,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM moves
GROUP BY ALL
