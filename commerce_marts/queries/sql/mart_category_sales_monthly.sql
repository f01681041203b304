SELECT order_year, order_month, category, sum(amount)::DOUBLE AS category_revenue,
       fsum(quantity) AS units_sold, favg(unit_price) AS avg_unit_price
FROM {{parts/items}}
GROUP BY ALL
