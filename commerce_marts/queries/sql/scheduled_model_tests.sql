WITH monthly AS {{mart_monthly_revenue}},
growth AS {{mart_revenue_mom}},
nulls(model, counts) AS (
    SELECT 'stg_fact_orders', MAP {'order_id': count(*) - count(order_id),
                                   'order_year': count(*) - count(order_year),
                                   'order_month': count(*) - count(order_month)}
    FROM fact_orders
    UNION ALL
    SELECT 'stg_fact_order_items', MAP {'order_id': count(*) - count(order_id),
                                        'category': count(*) - count(category),
                                        'quantity': count(*) - count(quantity)}
    FROM fact_order_items
    UNION ALL
    SELECT 'mart_monthly_revenue', MAP {'order_yyyymm': count(*) - count(order_yyyymm),
                                        'revenue': count(*) - count(revenue)}
    FROM monthly
    UNION ALL
    SELECT 'mart_revenue_mom', MAP {'order_yyyymm': count(*) - count(order_yyyymm),
                                    'revenue': count(*) - count(revenue)}
    FROM growth
    UNION ALL
    SELECT 'mart_category_sales_monthly',
           MAP {'category': count(*) - count(category),
                'category_revenue': count(*) - count(category_revenue)}
    FROM {{mart_category_sales_monthly}}
    UNION ALL
    SELECT 'mart_cohort_retention', MAP {'cohort_month': count(*) - count(cohort_month)}
    FROM {{mart_cohort_retention}}
    UNION ALL
    SELECT 'mart_monthly_churn', MAP {'order_month_start': count(*) - count(order_month_start),
                                      'churn_rate': count(*) - count(churn_rate)}
    FROM {{mart_monthly_churn}}
    UNION ALL
    VALUES ('starter_first', MAP {'id': 1}), ('starter_second', MAP {'id': 0})
), repeats AS (
    SELECT 'stg_fact_orders' AS model, 'order_id' AS column_name, count(order_id) AS violations
    FROM (SELECT order_id FROM fact_orders GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'mart_monthly_revenue', 'order_yyyymm', count(order_yyyymm)
    FROM (SELECT order_yyyymm FROM monthly GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'mart_revenue_mom', 'order_yyyymm', count(order_yyyymm)
    FROM (SELECT order_yyyymm FROM growth GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    VALUES ('starter_first', 'id', 0), ('starter_second', 'id', 0)
), results AS (
    SELECT model, unnest(map_keys(counts)) AS column_name, 'not_null' AS assertion,
           unnest(map_values(counts)) AS violations
    FROM nulls
    UNION ALL
    SELECT model, column_name, 'unique', violations FROM repeats
)
SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS run_passed FROM results
