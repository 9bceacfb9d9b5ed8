-- Warehouse orders after upserting the order-line master.
WITH cust AS (SELECT coalesce(m.customer_id, w.customer_id) AS customer_id,
       CASE WHEN m.customer_id IS NOT NULL THEN m.customer_name ELSE w.customer_name END AS customer_name,
       CASE WHEN m.customer_id IS NOT NULL THEN m.mobile_number ELSE w.mobile_number END AS mobile_number,
       CASE WHEN m.customer_id IS NOT NULL THEN m.region ELSE w.region END AS region
FROM warehouse_customers w FULL OUTER JOIN customer_master m ON m.customer_id = w.customer_id),
lookup AS (SELECT mobile_number, max(customer_id) AS customer_id FROM cust
           WHERE mobile_number IS NOT NULL GROUP BY mobile_number),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_no DESC) AS rn
                        FROM order_master) t WHERE rn = 1),
src AS (SELECT l.order_id, l.mobile_number, l.order_date_time, l.sku_id, l.sku_count,
               CAST(l.total_amount AS FLOAT) AS total_amount, k.customer_id
        FROM last l LEFT JOIN lookup k ON k.mobile_number = l.mobile_number)
SELECT coalesce(s.order_id, w.order_id) AS order_id,
       CASE WHEN s.order_id IS NOT NULL THEN s.mobile_number ELSE w.mobile_number END AS mobile_number,
       CASE WHEN s.order_id IS NOT NULL THEN s.order_date_time ELSE w.order_date_time END AS order_date_time,
       CASE WHEN s.order_id IS NOT NULL THEN s.sku_id ELSE w.sku_id END AS sku_id,
       CASE WHEN s.order_id IS NOT NULL THEN s.sku_count ELSE w.sku_count END AS sku_count,
       CASE WHEN s.order_id IS NOT NULL THEN s.total_amount ELSE w.total_amount END AS total_amount,
       CASE WHEN s.order_id IS NOT NULL THEN s.customer_id ELSE w.customer_id END AS customer_id
FROM warehouse_orders w FULL OUTER JOIN src s ON s.order_id = w.order_id
