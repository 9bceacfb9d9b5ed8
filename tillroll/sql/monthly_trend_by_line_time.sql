-- Distinct orders per month of each line's time.
SELECT strftime(order_date_time, '%Y-%m') AS month, count(DISTINCT order_id) AS orders_count
FROM order_master GROUP BY 1 ORDER BY 1
