-- The order facts with numeric month keys and an exact amount.
SELECT * REPLACE (order_year::INT AS order_year, order_month::INT AS order_month,
                  make_timestamp(epoch_us(order_timestamp)) AS order_timestamp),
       customer_customer_id AS customer_id,
       order_year::INT * 100 + order_month::INT AS order_yyyymm,
       make_date(order_year::INT, order_month::INT, 1)::TIMESTAMP AS month_start,
       order_total::DECIMAL(18, 6) AS amount
FROM fact_orders
