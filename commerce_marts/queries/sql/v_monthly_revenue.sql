-- The mean is rounded in whole millionths, because dividing decimals would give a double.
SELECT order_year, order_month, order_yyyymm, count(*) AS orders,
       sum(amount)::DOUBLE AS raw_revenue,
       if(sum(amount) < 0, '-', '') || round(abs(sum(amount)) * 0.000001, 2) || 'M'
           AS revenue_millions,
       round((sum(amount) * 1000000)::HUGEINT // count(amount) * 0.000001, 2)::DOUBLE
           AS avg_order_value
FROM {{parts/orders}}
GROUP BY ALL
