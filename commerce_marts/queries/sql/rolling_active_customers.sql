WITH lookback AS (
    SELECT order_date, unnest(range(30))::INT AS days_ago
    FROM (SELECT DISTINCT order_date FROM fact_orders)
), visits AS (
    SELECT DISTINCT customer_customer_id AS customer_id, order_date::DATE AS visited
    FROM fact_orders
)
SELECT order_date, count(DISTINCT customer_id) FILTER (days_ago = 0) AS active_1d,
       count(DISTINCT customer_id) FILTER (days_ago < 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d, active_1d / nullif(active_30d, 0) AS stickiness
FROM lookback JOIN visits ON visited = order_date::DATE - days_ago
GROUP BY order_date
