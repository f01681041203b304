WITH dropped AS (
    SELECT * FROM raw_orders ANTI JOIN {{parts/flat_feed}} USING (record_id)
), spelled AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(trim(order_timestamp, ' '),
                  '^(\d+)\.0$', '\1'),
                  '^(\d{4})/(\d\d)/(\d\d)( \d\d:\d\d:\d\d)?$', '\1-\2-\3\4'),
                  '^(\d\d)/(\d\d)/(\d{4})( \d\d:\d\d:\d\d)?$', '\3-\1-\2\4') AS by_time,
           regexp_extract(order_id, '^ORD-(\d{4})(\d\d)(\d\d)-', ['y', 'm', 'd']) AS by_id
    FROM dropped
), documents AS (
    SELECT * REPLACE (by_time AS order_timestamp), 'timestamp' AS recovered_by FROM spelled
    UNION ALL
    SELECT * REPLACE (concat_ws('-', by_id.y, by_id.m, by_id.d) AS order_timestamp), 'order_id'
    FROM spelled
), recovered AS (
    SELECT * FROM {{parts/flat_documents}}
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY recovered_by = 'order_id') = 1
), entries AS (
    SELECT record_id, unnest(if(len(items) > 0, items, [NULL])) AS item FROM recovered
), totals AS (
    SELECT record_id, count(*) AS lines, fsum(line_total) AS item_revenue
    FROM {{parts/typed_entries}}
    GROUP BY record_id
)
SELECT record_id, dropped.order_id, recovered_by, recovered.order_timestamp,
       order_year * 100 + order_month AS order_yyyymm, recovered.order_total,
       coalesce(lines, 0) AS item_rows, item_revenue
FROM dropped LEFT JOIN recovered USING (record_id) LEFT JOIN totals USING (record_id)
