-- The warehouse orders table, unchanged.
SELECT * FROM warehouse_orders
