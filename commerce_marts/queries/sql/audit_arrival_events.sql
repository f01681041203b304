SELECT object_key,
       CASE WHEN count(uploaded_at) = 0 THEN 'no_file'
            WHEN count(event_id) = 0 THEN 'never_announced'
            WHEN count(event_id) > 1 THEN 'repeated'
            ELSE 'ok' END AS finding,
       count(event_id) AS deliveries, count(DISTINCT event_id) AS events,
       min(event_time) AS first_event_time,
       make_timestamp(epoch_us(min(uploaded_at))) AS uploaded_at
FROM order_files FULL JOIN {{parts/announcements}} USING (object_key)
GROUP BY ALL
