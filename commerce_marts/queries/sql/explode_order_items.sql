WITH documents AS (FROM raw_orders),
entries AS (
    SELECT record_id, order_id, order_timestamp, order_date, order_year, order_month,
           unnest(if(len(items) > 0, items, [NULL])) AS item
    FROM {{parts/timed_documents}}
)
SELECT record_id, order_id, order_timestamp, order_date, order_year, order_month,
       product_id, category, quantity, unit_price, line_total
FROM {{parts/typed_entries}}
