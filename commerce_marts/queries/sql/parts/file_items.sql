-- One row for each line that loading the landed files stores.
WITH entries AS (
    SELECT *, {'product_id': entry->>'product_id', 'category': entry->>'category',
               'quantity': entry->>'quantity', 'unit_price': entry->>'unit_price'} AS item
    FROM (
        SELECT object_key, order_id, order_timestamp, order_date, order_year, order_month,
               unnest(if(len(items) > 0, items, [NULL])) AS entry
        FROM {{parts/file_orders}}
        WHERE has_items
    )
)
FROM {{parts/typed_entries}}
