WITH shown AS (
    SELECT *, [
        coalesce(if(amount < 0, '-', '') || format('{:,}', round(abs(amount))::BIGINT), '')
        FOR amount IN [total, total - earlier, so_far]
    ] AS texts
    FROM {{parts/revenue_trend}}
)
SELECT order_yyyymm, texts[1] AS revenue, texts[2] AS revenue_change,
       if(earlier <> 0, (total - earlier)::DOUBLE / earlier, NULL) AS revenue_growth_rate,
       texts[3] AS running_revenue
FROM shown
