WITH entries AS (SELECT record_id, unnest(items) AS item FROM raw_orders),
lines AS {{parts/typed_entries}},
unreadable AS (
    SELECT record_id FROM raw_orders EXCEPT SELECT record_id FROM {{parts/flat_feed}}
), problems AS (
    SELECT record_id, 'unreadable_timestamp' AS problem FROM unreadable
    UNION SELECT record_id, 'no_order_id' FROM raw_orders WHERE order_id IS NULL
    UNION SELECT record_id, 'no_customer_id' FROM raw_orders WHERE customer.customer_id IS NULL
    UNION SELECT record_id, 'no_items' FROM raw_orders WHERE coalesce(len(items), 0) = 0
    UNION SELECT record_id, 'no_category' FROM lines WHERE category IS NULL
    UNION SELECT record_id, 'no_quantity' FROM lines WHERE quantity IS NULL
    UNION SELECT record_id, 'no_unit_price' FROM lines WHERE unit_price IS NULL
    UNION SELECT record_id, 'no_total'
          FROM (SELECT record_id, order_total AS spelled FROM raw_orders)
          WHERE {{parts/number}} IS NULL
)
SELECT record_id, problem, order_id, record_id IN (FROM unreadable) AS dropped
FROM problems JOIN raw_orders USING (record_id)
