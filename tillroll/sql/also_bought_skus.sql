-- The five SKUs most often found in the same orders as each SKU.
WITH held AS (SELECT DISTINCT order_id, sku_id FROM order_master WHERE sku_id IS NOT NULL),
totals AS (SELECT sku_id, count(*) AS n FROM held GROUP BY sku_id),
pairs AS (
  SELECT a.sku_id, b.sku_id AS companion_sku, count(*) AS shared_orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY shared_orders DESC, companion_sku) AS rank FROM pairs
)
SELECT sku_id, rank, companion_sku, shared_orders, shared_orders / n AS share
FROM ranked JOIN totals USING (sku_id) WHERE rank <= 5
