-- Customers linked by phone to more than one order (master path).
WITH enriched AS (
  SELECT l.*, c.customer_id, c.region
  FROM order_master l LEFT JOIN customer_master c ON c.mobile_number = l.mobile_number)
SELECT customer_id, count(DISTINCT order_id) AS order_count
FROM enriched WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT order_id) > 1 ORDER BY customer_id
