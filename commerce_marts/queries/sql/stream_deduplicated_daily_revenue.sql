SELECT order_date, sales_channel, count(*) AS orders, fsum(order_total) AS revenue
FROM {{parts/flat_feed}}
WHERE recency = 1
GROUP BY ALL
