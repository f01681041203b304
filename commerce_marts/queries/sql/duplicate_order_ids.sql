SELECT order_id, count(*) AS copies, count(DISTINCT stored) AS versions,
       min(order_yyyymm) AS first_yyyymm, max(order_yyyymm) AS last_yyyymm,
       min(order_total) AS min_total, max(order_total) AS max_total
FROM {{parts/orders}} stored
GROUP BY order_id
HAVING count(order_id) > 1
