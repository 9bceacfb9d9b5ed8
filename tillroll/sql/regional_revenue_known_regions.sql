-- Master revenue by known region, shared phones crediting every holder.
WITH enriched AS (
  SELECT l.*, c.customer_id, c.region
  FROM order_master l LEFT JOIN customer_master c ON c.mobile_number = l.mobile_number),
ov AS (SELECT order_id, customer_id, max(coalesce(total_amount, 0)) AS order_total, max(region) AS region
       FROM enriched GROUP BY order_id, customer_id)
SELECT region, sum(order_total) AS revenue FROM ov
WHERE customer_id IS NOT NULL AND region IS NOT NULL GROUP BY region ORDER BY region
