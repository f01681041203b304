SELECT 'orders_' || order_timestamp[1:4] || '_' || order_timestamp[6:7] AS file_stem,
       count(*) AS documents, sum(len(items))::BIGINT AS item_count, fsum(order_total) AS revenue,
       min(order_id) AS first_order_id, max(order_id) AS last_order_id
FROM {{nest_order_documents}}
GROUP BY ALL
