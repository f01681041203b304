SELECT order_id, order_timestamp, sales_channel, order_total, currency, order_note, order_date,
       customer_customer_id, customer_country, customer_segment, payment_method, payment_status,
       order_year::VARCHAR AS order_year, order_month::VARCHAR AS order_month
FROM {{parts/file_orders}}
