-- Customer feed records cleaning drops, with the first reason.
SELECT DISTINCT file_name, record_no, customer_id, mobile_number,
       CASE WHEN CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END IS NULL THEN 'null_customer_id' ELSE 'null_mobile_number' END AS reason
FROM customer_feed
WHERE CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END IS NULL OR CASE WHEN mobile_number IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE mobile_number END IS NULL
