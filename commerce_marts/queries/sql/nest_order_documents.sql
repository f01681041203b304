WITH stored_once AS (
    SELECT * FROM {{parts/orders}} QUALIFY count(order_id) OVER (PARTITION BY order_id) = 1
), baskets AS (
    SELECT order_id,
           list({'product_id': product_id, 'category': category,
                 'quantity': quantity, 'unit_price': unit_price}
                ORDER BY product_id NULLS FIRST, category NULLS FIRST,
                         quantity NULLS FIRST, unit_price NULLS FIRST) AS items,
           sum(quantity::DECIMAL(24, 6) * unit_price::DECIMAL(24, 6)) * 100 AS cents
    FROM fact_order_items
    WHERE coalesce(product_id, category) IS NOT NULL OR coalesce(quantity, unit_price) IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, strftime(order_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS order_timestamp,
       {'customer_id': customer_id, 'country': customer_country, 'segment': customer_segment}
           AS customer,
       sales_channel, {'method': payment_method, 'status': payment_status} AS payment,
       coalesce(items, []) AS items,
       coalesce(if(abs(cents - trunc(cents)) = 0.5, 2 * round(cents * 0.5), round(cents)) / 100, 0)
           AS order_total,
       currency
FROM stored_once LEFT JOIN baskets USING (order_id)
