WITH taken AS (SELECT * FROM {{parts/flat_feed}} WHERE recency = 1 AND order_id IS NOT NULL)
SELECT order_year, order_month, category, count(*) AS item_rows, count(record_id) AS feed_rows,
       fsum(quantity) AS units_sold, fsum(line_total) AS category_revenue
FROM (
    SELECT * FROM {{parts/items}} ANTI JOIN taken USING (order_id)
    UNION ALL BY NAME
    SELECT * FROM {{explode_order_items}} SEMI JOIN taken USING (record_id)
)
GROUP BY ALL
