-- One row per (order, customer) of the fanned-out lines.
WITH enriched AS (
  SELECT l.*, c.customer_id, c.region
  FROM order_master l LEFT JOIN customer_master c ON c.mobile_number = l.mobile_number)
SELECT order_id, customer_id, max(order_date_time) AS order_date_time,
       max(coalesce(total_amount, 0)) AS order_total, max(region) AS region, count(*) AS line_count
FROM enriched GROUP BY order_id, customer_id
