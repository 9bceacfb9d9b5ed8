-- Warehouse customers after upserting the customer master.
SELECT coalesce(m.customer_id, w.customer_id) AS customer_id,
       CASE WHEN m.customer_id IS NOT NULL THEN m.customer_name ELSE w.customer_name END AS customer_name,
       CASE WHEN m.customer_id IS NOT NULL THEN m.mobile_number ELSE w.mobile_number END AS mobile_number,
       CASE WHEN m.customer_id IS NOT NULL THEN m.region ELSE w.region END AS region
FROM warehouse_customers w FULL OUTER JOIN customer_master m ON m.customer_id = w.customer_id
