-- Each order phone resolved to the greatest customer id holding it.
SELECT p.mobile_number, max(c.customer_id) AS customer_id, count(c.customer_id) AS candidates
FROM (SELECT DISTINCT mobile_number FROM order_master WHERE mobile_number IS NOT NULL) p
LEFT JOIN customer_master c ON c.mobile_number = p.mobile_number
GROUP BY p.mobile_number
