-- One flat row for each readable row of a relation named documents.
SELECT * EXCLUDE (customer, payment, spelled) REPLACE ({{parts/number}} AS order_total),
       customer.customer_id AS customer_customer_id, customer.country AS customer_country,
       customer.segment AS customer_segment,
       payment.method AS payment_method, payment.status AS payment_status
FROM (SELECT *, order_total AS spelled FROM {{parts/timed_documents}})
