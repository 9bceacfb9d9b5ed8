-- Distinct warehouse orders per calendar month.
SELECT strftime(order_date_time, '%Y-%m') AS month, count(DISTINCT order_id) AS orders_count
FROM warehouse_orders WHERE order_date_time IS NOT NULL GROUP BY 1 ORDER BY 1
