SELECT * FROM (
    SELECT 'order' AS row_kind, order_id, order_timestamp, customer_customer_id, payment_status,
           NULL AS product_id, NULL AS quantity, order_total AS amount
    FROM {{parts/orders}}
    UNION ALL
    SELECT 'item', order_id, order_timestamp, NULL, NULL, product_id, quantity, line_total
    FROM {{parts/items}}
)
WHERE order_id = (SELECT max(order_id) FROM fact_orders)
