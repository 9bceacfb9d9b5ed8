-- Top spenders on orders whose latest line is in the 30 days before as_of (master path).
WITH enriched AS (
  SELECT l.*, c.customer_id, c.region
  FROM order_master l LEFT JOIN customer_master c ON c.mobile_number = l.mobile_number),
ov AS (SELECT order_id, customer_id, max(order_date_time) AS t, max(coalesce(total_amount, 0)) AS order_total
       FROM enriched GROUP BY order_id, customer_id)
SELECT customer_id, sum(order_total) AS total_spend FROM ov
WHERE customer_id IS NOT NULL AND t >= TIMESTAMP '$as_of' - INTERVAL 30 DAY
GROUP BY customer_id ORDER BY total_spend DESC, customer_id LIMIT $limit
