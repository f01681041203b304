SELECT order_yyyymm, count(*) AS order_rows, count(DISTINCT order_id) AS distinct_orders,
       count(*) FILTER (surplus) AS surplus_rows,
       coalesce(sum(amount) FILTER (surplus), 0)::DOUBLE AS surplus_revenue,
       3 * count(*) FILTER (surplus) > count(*) AS double_loaded
FROM (
    SELECT *, order_id IS NOT NULL AND row_number() OVER (PARTITION BY stored) > 1 AS surplus
    FROM {{parts/orders}} stored
)
GROUP BY ALL
