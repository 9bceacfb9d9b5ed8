-- Raw phone texts with their digits-only form.
SELECT DISTINCT mobile_number AS raw_mobile, NULLIF(regexp_replace(mobile_number, '[^\p{Nd}]', '', 'g'), '') AS digits
FROM (SELECT mobile_number FROM customer_feed UNION ALL SELECT mobile_number FROM order_feed) p
WHERE mobile_number IS NOT NULL
