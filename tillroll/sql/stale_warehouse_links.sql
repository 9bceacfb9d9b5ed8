-- Warehouse orders whose stored customer differs from the one their phone resolves to now.
WITH lookup AS (SELECT mobile_number, max(customer_id) AS resolved_customer_id
                FROM warehouse_customers WHERE mobile_number IS NOT NULL GROUP BY mobile_number)
SELECT o.order_id, o.mobile_number, o.customer_id AS stored_customer_id, k.resolved_customer_id
FROM warehouse_orders o LEFT JOIN lookup k ON k.mobile_number = o.mobile_number
WHERE o.customer_id IS DISTINCT FROM k.resolved_customer_id
