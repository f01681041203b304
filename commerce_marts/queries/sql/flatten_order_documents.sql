SELECT record_id, order_id, order_timestamp, sales_channel, order_total, currency, order_note,
       order_date, customer_customer_id, customer_country, customer_segment, payment_method,
       payment_status, order_year, order_month
FROM {{parts/flat_feed}}
