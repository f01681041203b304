-- The order facts with the feed appended, in the columns that the marts need.
SELECT order_id, order_timestamp, customer_customer_id, order_total, order_year, order_month
FROM {{parts/orders}}
UNION ALL
SELECT order_id, order_timestamp, customer_customer_id, order_total, order_year, order_month
FROM {{parts/flat_feed}}
