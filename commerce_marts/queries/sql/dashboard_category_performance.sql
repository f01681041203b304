WITH sales AS (
    SELECT *, order_year * 12 + order_month AS month_number,
           sum(category_revenue::DECIMAL(18, 2)) OVER (PARTITION BY order_year, order_month)
               AS total
    FROM {{mart_category_sales_monthly}}
)
SELECT s.order_year, s.order_month, s.category, s.category_revenue, s.units_sold,
       s.category_revenue / nullif(s.total, 0) AS revenue_share,
       if(s.category_revenue IS NULL, NULL, 1 + (
           SELECT count(*) FROM sales better
           WHERE better.month_number = s.month_number
             AND better.category_revenue > s.category_revenue
       ))::INT AS revenue_rank,
       (s.category_revenue - p.category_revenue) / nullif(p.category_revenue, 0) AS growth_rate
FROM sales s
LEFT JOIN sales p
    ON p.month_number = s.month_number - 1 AND p.category IS NOT DISTINCT FROM s.category
