-- Each month's exact revenue beside that of the nearest earlier month and the running total.
SELECT order_yyyymm, month_start, sum(amount) AS total,
       lag(sum(amount)) OVER in_time AS earlier, sum(sum(amount)) OVER in_time AS so_far
FROM {{parts/orders}}
GROUP BY order_yyyymm, month_start
WINDOW in_time AS (ORDER BY order_yyyymm)
