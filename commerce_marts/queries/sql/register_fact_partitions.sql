SELECT table_name, order_year, order_month,
       order_year::INT * 100 + order_month::INT AS order_yyyymm, count(*) AS row_count,
       make_timestamp(epoch_us(min(order_timestamp))) AS first_order,
       make_timestamp(epoch_us(max(order_timestamp))) AS last_order
FROM (
    SELECT 'fact_orders' AS table_name, * FROM fact_orders
    UNION ALL BY NAME
    SELECT 'fact_order_items' AS table_name, * FROM fact_order_items
)
GROUP BY ALL
