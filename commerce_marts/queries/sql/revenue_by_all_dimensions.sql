SELECT lpad(bin(15 - grouping(order_yyyymm, customer_country, customer_segment, sales_channel)),
            4, '0') AS grouped_by,
       order_yyyymm, customer_country, customer_segment, sales_channel,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS active_customers,
       sum(amount)::DOUBLE AS revenue, avg(amount) AS avg_order_value
FROM {{parts/orders}}
GROUP BY CUBE (order_yyyymm, customer_country, customer_segment, sales_channel)
HAVING count(*) > 0
