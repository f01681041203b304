-- The readable feed records as flat rows, ranked within their order from the latest.
WITH documents AS (FROM raw_orders)
SELECT *, row_number() OVER (same_order ORDER BY arrived_at DESC, record_id DESC) AS recency,
       count(*) OVER same_order AS copies
FROM {{parts/flat_documents}}
WINDOW same_order AS (PARTITION BY order_id, if(order_id IS NULL, record_id, NULL))
