SELECT order_id, customer_customer_id, customer_country, customer_segment, sales_channel, currency,
       payment_method, payment_status, order_total, order_year, order_month, order_yyyymm,
       month_start AS order_month_start
FROM {{parts/orders}}
