-- Warehouse orders whose customer id names no customer.
SELECT o.order_id, o.customer_id FROM warehouse_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM warehouse_customers c WHERE c.customer_id = o.customer_id)
