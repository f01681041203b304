WITH RECURSIVE entries AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS holders,
           count(DISTINCT order_id) OVER () AS total
    FROM (SELECT DISTINCT order_id, product_id FROM fact_order_items)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), held(order_id, product_ids, by_chance, total) AS (
    SELECT order_id, [product_id], holders / total, total FROM entries
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id), by_chance * holders / total, total
    FROM held JOIN entries USING (order_id, total)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= greatest(5, total / 1000)
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS baskets,
       count(*) / total AS support, count(*) / total / min(by_chance) AS lift
FROM held
WHERE len(product_ids) > 1
GROUP BY product_ids, total
