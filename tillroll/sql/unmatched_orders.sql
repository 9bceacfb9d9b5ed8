-- Orders no customer phone links to, per month.
WITH per_order AS (
  SELECT l.order_id, max(l.order_date_time) AS t, max(coalesce(l.total_amount, 0)) AS value,
         bool_or(c.mobile_number IS NOT NULL) AS matched
  FROM order_master l
  LEFT JOIN (SELECT DISTINCT mobile_number FROM customer_master WHERE mobile_number IS NOT NULL) c
    ON c.mobile_number = l.mobile_number
  GROUP BY l.order_id)
SELECT strftime(t, '%Y-%m') AS month, count(*) AS unmatched_orders, sum(value) AS unmatched_value
FROM per_order WHERE NOT matched GROUP BY 1 ORDER BY 1
