-- Distinct orders per month of their latest line.
SELECT strftime(t, '%Y-%m') AS month, count(*) AS orders_count
FROM (SELECT order_id, max(order_date_time) AS t FROM order_master GROUP BY order_id) o
GROUP BY 1 ORDER BY 1
