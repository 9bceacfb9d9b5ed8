-- Every warehouse customer's order count, spend and first and last order.
WITH totals AS (
  SELECT order_id, customer_id, max(coalesce(CAST(total_amount AS DOUBLE), 0)) AS order_total,
         min(order_date_time) AS first_t, max(order_date_time) AS last_t
  FROM warehouse_orders WHERE customer_id IS NOT NULL GROUP BY order_id, customer_id)
SELECT c.customer_id, count(u.order_id) AS order_count, coalesce(sum(u.order_total), 0) AS total_spend,
       min(u.first_t) AS first_order, max(u.last_t) AS last_order
FROM (SELECT DISTINCT customer_id FROM warehouse_customers) c
LEFT JOIN totals u ON u.customer_id = c.customer_id
GROUP BY c.customer_id
