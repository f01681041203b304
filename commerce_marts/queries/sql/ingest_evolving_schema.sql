WITH RECURSIVE stored_orders AS {{parts/file_orders}},
stored_items AS {{parts/file_items}},
top_level AS (
    SELECT unnest(map_entries(element::MAP(VARCHAR, JSON)), recursive := true) FROM stored_orders
), nested(table_name, prefix, column_name, value) AS (
    (SELECT 'fact_orders', key || '_', NULL::VARCHAR, value
     FROM top_level WHERE key IN ('customer', 'payment')
     UNION ALL
     SELECT 'fact_order_items', '', NULL, entry FROM stored_items)
    UNION ALL
    SELECT table_name, prefix || child.key || '.', prefix || child.key, child.value
    FROM (
        SELECT *, unnest(map_entries(value::MAP(VARCHAR, JSON))) AS child
        FROM nested WHERE json_type(value) = 'OBJECT'
    )
), filled AS (
    SELECT table_name, column_name FROM nested
    WHERE json_type(value) NOT IN ('OBJECT', 'NULL')
      AND column_name NOT IN ('quantity', 'unit_price')
    UNION ALL
    SELECT 'fact_orders', key FROM top_level
    WHERE json_type(value) <> 'NULL' AND key NOT IN ('customer', 'payment', 'items', 'order_total')
    UNION ALL
    SELECT 'fact_orders', unnest(['order_date', 'order_year', 'order_month',
                                  if(order_total IS NULL, NULL, 'order_total')])
    FROM stored_orders
    UNION ALL
    SELECT 'fact_order_items', unnest(['order_timestamp', 'order_date', 'order_year', 'order_month',
                                       if(order_id IS NULL, NULL, 'order_id'),
                                       if(quantity IS NULL, NULL, 'quantity'),
                                       if(unit_price IS NULL, NULL, 'unit_price'),
                                       if(line_total IS NULL, NULL, 'line_total')])
    FROM stored_items
)
SELECT *, count(*) AS filled_rows FROM filled WHERE column_name IS NOT NULL GROUP BY ALL
