SELECT order_year, order_month, category,
       coalesce(if(sum(amount) < 0, '-', '') || format('{:,}', round(abs(sum(amount)))::BIGINT), '')
           AS category_revenue,
       fsum(quantity) AS units_sold
FROM {{parts/items}}
GROUP BY ALL
