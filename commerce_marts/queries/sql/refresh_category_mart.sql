WITH appended AS (
    SELECT * EXCLUDE (order_yyyymm, amount) FROM {{parts/items}}
    UNION ALL BY NAME
    FROM {{explode_order_items}}
)
FROM (WITH fact_order_items AS (FROM appended) FROM {{mart_category_sales_monthly}})
