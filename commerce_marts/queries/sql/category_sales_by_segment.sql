SELECT order_yyyymm, customer_segment, category, sum(amount)::DOUBLE AS category_revenue,
       fsum(quantity) AS units_sold, count(DISTINCT order_id) AS orders
FROM {{parts/items}}
LEFT JOIN (SELECT order_id, min(customer_segment) AS customer_segment FROM fact_orders GROUP BY ALL)
    USING (order_id)
GROUP BY ALL
