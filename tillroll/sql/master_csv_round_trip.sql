-- The order-line master's six data columns, as the CSV round trip must return them.
SELECT order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount FROM order_master
