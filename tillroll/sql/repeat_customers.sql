-- Distinct orders are counted per customer id; details follow for those with several.
SELECT customer_id, customer_name, mobile_number, region, order_count
FROM warehouse_customers
JOIN (SELECT customer_id, count(*) AS order_count
      FROM (SELECT DISTINCT customer_id, order_id FROM warehouse_orders
            WHERE customer_id IS NOT NULL AND order_id IS NOT NULL) AS placed
      GROUP BY customer_id) AS counted USING (customer_id)
WHERE order_count > 1
ORDER BY order_count DESC, customer_id
