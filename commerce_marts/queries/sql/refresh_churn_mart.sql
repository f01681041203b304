WITH appended AS {{parts/orders_after_feed}}
FROM (WITH fact_orders AS (FROM appended) FROM {{mart_monthly_churn}})
