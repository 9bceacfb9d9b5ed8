-- Returning customers per month of first order.
WITH placed AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date_time) AS m
  FROM warehouse_orders WHERE customer_id IS NOT NULL AND order_date_time IS NOT NULL
), begun AS (SELECT customer_id, min(m) AS c FROM placed GROUP BY customer_id),
size AS (SELECT c, count(*) AS n FROM begun GROUP BY c)
SELECT strftime(c, '%Y-%m') AS cohort, CAST(date_diff('month', c, m) AS INTEGER) AS months_later,
       count(*) AS customers, count(*) / any_value(n) AS share
FROM placed JOIN begun USING (customer_id) JOIN size USING (c)
GROUP BY c, m
