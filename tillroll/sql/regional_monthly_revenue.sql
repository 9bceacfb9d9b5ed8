-- Warehouse revenue by region and month.
WITH totals AS (
  SELECT order_id, customer_id, max(coalesce(CAST(total_amount AS DOUBLE), 0)) AS order_total,
         max(order_date_time) AS t
  FROM warehouse_orders WHERE customer_id IS NOT NULL GROUP BY order_id, customer_id)
SELECT c.region, strftime(u.t, '%Y-%m') AS month, sum(u.order_total) AS revenue
FROM totals u JOIN warehouse_customers c ON c.customer_id = u.customer_id
GROUP BY 1, 2 ORDER BY 1, 2
