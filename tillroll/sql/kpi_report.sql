-- The four warehouse KPIs as (kpi, item, value).
WITH repeats AS (
  SELECT customer_id, customer_name, mobile_number, region, order_count
  FROM warehouse_customers
  JOIN (SELECT customer_id, count(*) AS order_count
        FROM (SELECT DISTINCT customer_id, order_id FROM warehouse_orders
              WHERE customer_id IS NOT NULL AND order_id IS NOT NULL) AS placed
        GROUP BY customer_id) AS counted USING (customer_id)
  WHERE order_count > 1
  ORDER BY order_count DESC, customer_id
), months AS (
  SELECT strftime(order_date_time, '%Y-%m') AS month, count(DISTINCT order_id) AS orders_count
  FROM warehouse_orders WHERE order_date_time IS NOT NULL GROUP BY month
), regions AS (
  SELECT region, sum(spend) AS revenue
  FROM warehouse_customers
  JOIN (SELECT customer_id, sum(order_value) AS spend
        FROM (SELECT customer_id, order_id, max(coalesce(total_amount::DOUBLE, 0)) AS order_value
              FROM warehouse_orders WHERE customer_id IS NOT NULL
              GROUP BY ALL) AS valued
        GROUP BY customer_id) AS spent USING (customer_id)
  GROUP BY region
), spenders AS (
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
)
SELECT 'repeat_customers' AS kpi, customer_id AS item, order_count::DOUBLE AS value FROM repeats
UNION ALL SELECT 'monthly_order_trend', month, orders_count::DOUBLE FROM months
UNION ALL SELECT 'regional_revenue', region, revenue FROM regions
UNION ALL SELECT 'top_spenders_30d', customer_id, total_spend FROM spenders
