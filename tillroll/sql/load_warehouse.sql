-- Counts of a warehouse load per target table.
WITH new_c AS (SELECT coalesce(m.customer_id, w.customer_id) AS customer_id,
       CASE WHEN m.customer_id IS NOT NULL THEN m.customer_name ELSE w.customer_name END AS customer_name,
       CASE WHEN m.customer_id IS NOT NULL THEN m.mobile_number ELSE w.mobile_number END AS mobile_number,
       CASE WHEN m.customer_id IS NOT NULL THEN m.region ELSE w.region END AS region
FROM warehouse_customers w FULL OUTER JOIN customer_master m ON m.customer_id = w.customer_id),
c_counts AS (
  SELECT count(*) FILTER (WHERE w.customer_id IS NULL) AS inserted,
         count(*) FILTER (WHERE w.customer_id IS NOT NULL AND (w.customer_name IS DISTINCT FROM m.customer_name
              OR w.mobile_number IS DISTINCT FROM m.mobile_number OR w.region IS DISTINCT FROM m.region)) AS updated,
         count(*) FILTER (WHERE w.customer_id IS NOT NULL AND NOT (w.customer_name IS DISTINCT FROM m.customer_name
              OR w.mobile_number IS DISTINCT FROM m.mobile_number OR w.region IS DISTINCT FROM m.region)) AS unchanged
  FROM customer_master m LEFT JOIN warehouse_customers w ON w.customer_id = m.customer_id),
new_o AS (WITH cust2 AS (SELECT coalesce(m.customer_id, w.customer_id) AS customer_id,
       CASE WHEN m.customer_id IS NOT NULL THEN m.customer_name ELSE w.customer_name END AS customer_name,
       CASE WHEN m.customer_id IS NOT NULL THEN m.mobile_number ELSE w.mobile_number END AS mobile_number,
       CASE WHEN m.customer_id IS NOT NULL THEN m.region ELSE w.region END AS region
FROM warehouse_customers w FULL OUTER JOIN customer_master m ON m.customer_id = w.customer_id),
lookup AS (SELECT mobile_number, max(customer_id) AS customer_id FROM cust2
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
FROM warehouse_orders w FULL OUTER JOIN src s ON s.order_id = w.order_id),
lookup2 AS (SELECT mobile_number, max(customer_id) AS customer_id FROM new_c
            WHERE mobile_number IS NOT NULL GROUP BY mobile_number),
last2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_no DESC) AS rn
                         FROM order_master) t WHERE rn = 1),
src2 AS (SELECT l.order_id, l.mobile_number, l.order_date_time, l.sku_id, l.sku_count,
                CAST(l.total_amount AS FLOAT) AS total_amount, k.customer_id
         FROM last2 l LEFT JOIN lookup2 k ON k.mobile_number = l.mobile_number),
o_counts AS (
  SELECT count(*) FILTER (WHERE w.order_id IS NULL) AS inserted,
         count(*) FILTER (WHERE w.order_id IS NOT NULL AND (
              w.mobile_number IS DISTINCT FROM s.mobile_number OR w.order_date_time IS DISTINCT FROM s.order_date_time
              OR w.sku_id IS DISTINCT FROM s.sku_id OR w.sku_count IS DISTINCT FROM s.sku_count
              OR w.total_amount IS DISTINCT FROM s.total_amount OR w.customer_id IS DISTINCT FROM s.customer_id)) AS updated,
         count(*) FILTER (WHERE w.order_id IS NOT NULL AND NOT (
              w.mobile_number IS DISTINCT FROM s.mobile_number OR w.order_date_time IS DISTINCT FROM s.order_date_time
              OR w.sku_id IS DISTINCT FROM s.sku_id OR w.sku_count IS DISTINCT FROM s.sku_count
              OR w.total_amount IS DISTINCT FROM s.total_amount OR w.customer_id IS DISTINCT FROM s.customer_id)) AS unchanged
  FROM src2 s LEFT JOIN warehouse_orders w ON w.order_id = s.order_id)
SELECT 'customers' AS "table", inserted, updated, unchanged, (SELECT count(*) FROM new_c) AS target_rows,
       NULL::BIGINT AS unmatched FROM c_counts
UNION ALL
SELECT 'orders', inserted, updated, unchanged, (SELECT count(*) FROM new_o),
       (SELECT count(*) FROM new_o WHERE customer_id IS NULL) FROM o_counts
