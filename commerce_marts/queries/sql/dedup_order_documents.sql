SELECT record_id, order_id, order_timestamp, payment_status, order_total,
       coalesce(len(items), 0)::INT AS item_count, copies
FROM {{parts/flat_feed}}
WHERE recency = 1
