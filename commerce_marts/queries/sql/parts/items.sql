-- The item facts with numeric month keys and an exact amount.
SELECT * REPLACE (order_year::INT AS order_year, order_month::INT AS order_month,
                  make_timestamp(epoch_us(order_timestamp)) AS order_timestamp),
       order_year::INT * 100 + order_month::INT AS order_yyyymm,
       line_total::DECIMAL(18, 6) AS amount
FROM fact_order_items
