WITH order_copies AS (SELECT *, count(*) AS copies FROM {{parts/orders}} GROUP BY ALL),
item_copies AS (SELECT *, count(*) AS copies FROM {{parts/items}} GROUP BY ALL),
reloaded AS (
    SELECT order_id, max(copies) AS loads FROM order_copies GROUP BY order_id HAVING count(*) = 1
), repaired AS (
    SELECT *, ceil(copies / coalesce(loads, 1))::BIGINT AS kept
    FROM (
        SELECT true AS is_order, order_id, order_yyyymm, amount, copies FROM order_copies
        UNION ALL
        SELECT false, order_id, order_yyyymm, amount, copies FROM item_copies
    ) LEFT JOIN reloaded USING (order_id)
)
SELECT order_yyyymm,
       sum(if(is_order, copies, 0))::BIGINT AS order_rows_before,
       sum(if(is_order, kept, 0))::BIGINT AS order_rows_after,
       sum(if(is_order, 0, copies))::BIGINT AS item_rows_before,
       sum(if(is_order, 0, kept))::BIGINT AS item_rows_after,
       sum(if(is_order, amount * kept, NULL))::DOUBLE AS revenue_after,
       sum(if(is_order, NULL, amount * kept))::DOUBLE AS item_revenue_after
FROM repaired
GROUP BY ALL
