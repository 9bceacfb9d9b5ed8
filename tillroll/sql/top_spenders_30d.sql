-- Spend of the 30 days before as_of per customer, the greatest first.
SELECT customer_id, customer_name, mobile_number, region, spend AS total_spend
FROM warehouse_customers
JOIN (SELECT customer_id, sum(order_value) AS spend
      FROM (SELECT customer_id, order_id, max(coalesce(total_amount::DOUBLE, 0)) AS order_value
            FROM warehouse_orders WHERE customer_id IS NOT NULL
              AND order_date_time >= TIMESTAMP '$as_of' - INTERVAL 30 DAY
            GROUP BY ALL) AS valued
      GROUP BY customer_id) AS spent USING (customer_id)
ORDER BY total_spend DESC, customer_id
LIMIT $limit
