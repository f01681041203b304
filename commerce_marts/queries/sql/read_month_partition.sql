SELECT order_id, make_timestamp(epoch_us(order_timestamp)) AS order_timestamp,
       customer_customer_id, order_total, order_month, 202404 AS order_yyyymm
FROM fact_orders
WHERE order_year = '2024' AND order_month IN ('4', '04')
