-- Regional revenue with the null region labelled Unknown.
WITH totals AS (
  SELECT order_id, customer_id, max(coalesce(CAST(total_amount AS DOUBLE), 0)) AS order_total,
         max(order_date_time) AS t
  FROM warehouse_orders WHERE customer_id IS NOT NULL GROUP BY order_id, customer_id)
SELECT coalesce(c.region, 'Unknown') AS region, coalesce(sum(u.order_total), 0) AS revenue
FROM totals u JOIN warehouse_customers c ON c.customer_id = u.customer_id
GROUP BY 1 ORDER BY revenue DESC, region
