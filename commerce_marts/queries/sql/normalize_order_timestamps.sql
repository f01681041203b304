SELECT record_id, order_timestamp, order_date, order_year, order_month FROM {{parts/flat_feed}}
