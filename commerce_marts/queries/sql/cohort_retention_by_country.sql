WITH won AS (
    SELECT customer_id, customer_country AS first_country
    FROM {{parts/orders}}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY order_timestamp, customer_country NULLS LAST
    ) = 1
)
SELECT first_country, cohort_month, months_since_cohort, count(*) AS active_customers,
       count(*) / max(count(*)) OVER (PARTITION BY first_country, cohort_month) AS retention_rate
FROM {{parts/visits}} JOIN won USING (customer_id)
GROUP BY first_country, cohort_month, months_since_cohort
