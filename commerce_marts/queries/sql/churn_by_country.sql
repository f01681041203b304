WITH visits AS (
    SELECT customer_id, order_yyyymm, (NOT comes_next_month)::INT AS churned,
           avg((NOT comes_next_month)::INT) OVER (PARTITION BY order_yyyymm) AS overall
    FROM {{parts/visits}}
    WHERE customer_id IS NOT NULL
)
SELECT order_yyyymm, customer_country, count(*) AS active_customers,
       sum(churned)::BIGINT AS churned_customers, avg(churned) AS churn_rate,
       overall AS overall_churn_rate, avg(churned) / nullif(overall, 0) AS churn_index
FROM (SELECT DISTINCT customer_id, order_yyyymm, customer_country FROM {{parts/orders}})
JOIN visits USING (customer_id, order_yyyymm)
GROUP BY order_yyyymm, customer_country, overall
