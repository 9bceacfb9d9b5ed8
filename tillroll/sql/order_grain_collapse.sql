-- Each order's last line.
SELECT order_id, line_no, mobile_number, order_date_time, sku_id, sku_count, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_no DESC) AS rn FROM order_master) t
WHERE rn = 1
