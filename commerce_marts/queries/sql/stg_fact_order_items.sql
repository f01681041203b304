SELECT order_id, order_year, order_month, category, product_id, quantity, unit_price, line_total
FROM {{parts/items}}
