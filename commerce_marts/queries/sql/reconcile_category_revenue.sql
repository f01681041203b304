WITH ranked AS (
    SELECT order_yyyymm, sum(amount) AS amount,
           row_number() OVER (PARTITION BY order_yyyymm ORDER BY sum(amount) DESC NULLS LAST)
               AS place
    FROM {{parts/items}}
    GROUP BY order_yyyymm, category
), monthly AS (
    SELECT order_yyyymm, coalesce(sum(amount) FILTER (place IS NULL), 0) AS charged,
           coalesce(sum(amount) FILTER (place <= 3), 0) AS best,
           coalesce(sum(amount) FILTER (place > 3), 0) AS rest
    FROM (FROM ranked UNION ALL SELECT order_yyyymm, amount, NULL FROM {{parts/orders}})
    GROUP BY ALL
)
SELECT order_yyyymm, charged::DOUBLE AS order_revenue, best::DOUBLE AS top_3_revenue,
       rest::DOUBLE AS other_revenue, (charged - best - rest)::DOUBLE AS unexplained,
       abs(charged - best - rest) < 0.01 AS balanced
FROM monthly
