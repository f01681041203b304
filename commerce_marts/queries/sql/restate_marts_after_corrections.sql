WITH taken AS (SELECT * FROM {{parts/flat_feed}} WHERE recency = 1 AND order_id IS NOT NULL),
order_copies AS (SELECT *, count(*) AS copies FROM {{parts/orders}} GROUP BY ALL),
item_copies AS (SELECT *, count(*) AS copies FROM {{parts/items}} GROUP BY ALL),
reloaded AS (
    SELECT order_id, max(copies) AS loads FROM order_copies GROUP BY order_id HAVING count(*) = 1
), earlier AS (
    SELECT true AS is_order, order_id, order_yyyymm AS yyyymm, customer_id AS name, amount, copies
    FROM order_copies
    UNION ALL
    SELECT false, order_id, order_yyyymm, category, amount, copies FROM item_copies
), facts AS (
    SELECT 'before' AS side, is_order, yyyymm, name, amount::DOUBLE * copies AS amount FROM earlier
    UNION ALL
    SELECT 'after', is_order, yyyymm, name, amount::DOUBLE * ceil(copies / coalesce(loads, 1))
    FROM (FROM earlier ANTI JOIN taken USING (order_id)) LEFT JOIN reloaded USING (order_id)
    UNION ALL
    SELECT 'after', true, order_year * 100 + order_month, customer_customer_id, order_total
    FROM taken
    UNION ALL
    SELECT 'after', false, order_year * 100 + order_month, category, line_total
    FROM {{explode_order_items}} SEMI JOIN taken USING (record_id)
), visits AS (
    SELECT *, min(yyyymm) OVER history AS cohort, number - min(number) OVER history AS age,
           lag(number) OVER history IS DISTINCT FROM number - 1 AS was_away
    FROM (
        SELECT DISTINCT side, name, yyyymm, yyyymm // 100 * 12 + yyyymm % 100 AS number
        FROM facts WHERE is_order
    )
    WINDOW history AS (PARTITION BY side, name ORDER BY number)
), figures(mart, side, yyyymm, category, months_since_cohort, figure) AS (
    SELECT 'mart_monthly_revenue', side, yyyymm, NULL::VARCHAR, NULL::BIGINT, fsum(amount)
    FROM facts WHERE is_order GROUP BY side, yyyymm
    UNION ALL
    SELECT 'mart_revenue_mom', side, yyyymm, NULL, NULL,
           sum(fsum(amount)) OVER (PARTITION BY side ORDER BY yyyymm)
    FROM facts WHERE is_order GROUP BY side, yyyymm
    UNION ALL
    SELECT 'mart_category_sales_monthly', side, yyyymm, name, NULL, fsum(amount)
    FROM facts WHERE NOT is_order GROUP BY side, yyyymm, name
    UNION ALL
    SELECT 'mart_cohort_retention', side, cohort, NULL, age, count(*)
    FROM visits WHERE name IS NOT NULL GROUP BY side, cohort, age
    UNION ALL
    SELECT 'mart_monthly_churn', side, yyyymm, NULL, NULL, count(name) FILTER (was_away)
    FROM visits GROUP BY side, yyyymm
)
SELECT mart, yyyymm, category, months_since_cohort,
       if(count(*) = 2, 'both', any_value(side)) AS presence,
       max(figure) FILTER (side = 'before') AS value_before,
       max(figure) FILTER (side = 'after') AS value_after
FROM figures
GROUP BY mart, yyyymm, category, months_since_cohort
