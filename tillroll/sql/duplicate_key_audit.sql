-- Repeated keys in masters and warehouse tables.
SELECT 'customer_master' AS table_name, customer_id AS key_value, count(*) AS occurrences
FROM customer_master GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'order_master', coalesce(order_id, '') || '|' || coalesce(sku_id, ''), count(*)
FROM order_master GROUP BY order_id, sku_id HAVING count(*) > 1
UNION ALL
SELECT 'warehouse_customers', customer_id, count(*)
FROM warehouse_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'warehouse_orders', order_id, count(*)
FROM warehouse_orders GROUP BY order_id HAVING count(*) > 1
