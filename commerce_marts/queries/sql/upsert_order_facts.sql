WITH taken AS (SELECT * FROM {{parts/flat_feed}} WHERE recency = 1 AND order_id IS NOT NULL)
SELECT order_id, order_timestamp, customer_customer_id, payment_status, order_total,
       order_yyyymm, 'kept' AS action
FROM {{parts/orders}} ANTI JOIN taken USING (order_id)
UNION ALL
SELECT order_id, order_timestamp, customer_customer_id, payment_status, order_total,
       order_year * 100 + order_month,
       if(order_id IN (SELECT order_id FROM fact_orders), 'replaced', 'inserted')
FROM taken
