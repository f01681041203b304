SELECT strftime(arrival, '%Y%m')::INT AS arrival_yyyymm,
       order_year * 100 + order_month AS order_yyyymm,
       date_diff('month', order_timestamp::DATE, arrival)::INT AS months_late,
       count(*) AS records, fsum(order_total) AS revenue,
       max(arrival - order_timestamp::DATE)::INT AS max_days_late
FROM (SELECT *, make_timestamp(epoch_us(arrived_at))::DATE AS arrival FROM {{parts/flat_feed}})
GROUP BY ALL
