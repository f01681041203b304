SELECT order_id, customer_customer_id, customer_country, customer_segment, sales_channel,
       payment_method, payment_status, currency, order_total, order_year, order_month,
       year(first_day)::INT AS order_year_int, month(first_day)::INT AS order_month_int,
       strftime(first_day, '%Y%m')::INT AS order_yyyymm, first_day::TIMESTAMP AS order_month_start
FROM (SELECT *, make_date(order_year::INT, order_month::INT, 1) AS first_day FROM fact_orders)
