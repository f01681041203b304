SELECT product_id,
       CASE WHEN price IS NULL THEN 'unknown'
            WHEN count(order_date) = 0 THEN 'never_sold'
            ELSE 'listed' END AS status,
       count(order_date) AS item_rows,
       if(price IS NULL, NULL,
          count(order_date) FILTER (sold.category IS DISTINCT FROM listed.category))
           AS wrong_category_rows,
       if(price IS NULL, NULL,
          count(*) FILTER (abs(unit_price::DECIMAL(18, 6) - price::DECIMAL(18, 6)) > 0.005))
           AS off_list_rows,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
FROM fact_order_items sold FULL JOIN product_catalog listed USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, price
