WITH charged AS (
    SELECT order_id, count(*) AS order_rows, sum(amount) AS total FROM {{parts/orders}} GROUP BY ALL
), sold AS (
    SELECT order_id, count(*) AS item_rows, sum(amount) AS total FROM {{parts/items}} GROUP BY ALL
)
SELECT order_id,
       CASE WHEN sold.item_rows IS NULL THEN 'no_items'
            WHEN charged.order_rows IS NULL THEN 'no_order'
            WHEN (charged.total IS NULL) <> (sold.total IS NULL) THEN 'amount_missing'
            WHEN abs(charged.total - sold.total) >= 0.01 THEN 'total_differs' END AS finding,
       coalesce(order_rows, 0) AS order_rows, coalesce(item_rows, 0) AS item_rows,
       charged.total::DOUBLE AS order_amount, sold.total::DOUBLE AS item_amount,
       (charged.total - sold.total)::DOUBLE AS difference
FROM charged FULL JOIN sold USING (order_id)
WHERE order_id IS NOT NULL AND finding IS NOT NULL
