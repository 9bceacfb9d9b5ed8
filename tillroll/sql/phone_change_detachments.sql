-- Customers whose phone changed since the warehouse load.
SELECT m.customer_id, w.mobile_number AS old_mobile, m.mobile_number AS new_mobile,
       coalesce((SELECT count(DISTINCT o.order_id) FROM order_master o
                 WHERE o.mobile_number = w.mobile_number), 0) AS orders_on_old_phone
FROM customer_master m JOIN warehouse_customers w ON w.customer_id = m.customer_id
WHERE m.mobile_number IS DISTINCT FROM w.mobile_number
