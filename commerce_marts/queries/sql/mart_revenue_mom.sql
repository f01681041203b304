SELECT order_yyyymm, month_start AS order_month_start, total::DOUBLE AS revenue,
       (total - earlier)::DOUBLE AS revenue_change_mom,
       if(earlier <> 0, (total - earlier)::DOUBLE / earlier, NULL) AS revenue_growth_rate,
       so_far::DOUBLE AS cumulative_revenue
FROM {{parts/revenue_trend}}
