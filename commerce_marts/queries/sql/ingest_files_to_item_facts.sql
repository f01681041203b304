SELECT order_id, order_timestamp, order_date, product_id, category, quantity, unit_price,
       line_total, order_year::VARCHAR AS order_year, order_month::VARCHAR AS order_month
FROM {{parts/file_items}}
