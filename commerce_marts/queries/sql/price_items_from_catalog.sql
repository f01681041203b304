WITH entries AS (
    SELECT record_id, generate_subscripts(items, 1)::INT AS item_position, unnest(items) AS item
    FROM raw_orders
)
SELECT record_id, item_position, product_id, listed.category, quantity, price AS list_price,
       quantity * price AS list_amount, quantity * (price - unit_price) AS discount
FROM {{parts/typed_entries}} LEFT JOIN product_catalog listed USING (product_id)
