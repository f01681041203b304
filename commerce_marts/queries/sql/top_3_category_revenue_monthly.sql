SELECT order_year, order_month, category, category_revenue AS revenue
FROM {{mart_category_sales_monthly}}
QUALIFY row_number() OVER (
    PARTITION BY order_year, order_month
    ORDER BY category_revenue DESC NULLS LAST, category NULLS LAST
) <= 3
