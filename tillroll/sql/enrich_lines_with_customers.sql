-- Order-master lines with customer id and region, fanned out over shared phones.
SELECT l.line_no, l.order_id, l.mobile_number, l.order_date_time, l.sku_id, l.sku_count,
       l.total_amount, c.customer_id, c.region
FROM order_master l LEFT JOIN customer_master c ON c.mobile_number = l.mobile_number
