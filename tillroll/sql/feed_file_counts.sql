-- Row accounting per landed feed file.
WITH 
clean_customers AS (
  SELECT file_name, min(record_no) AS record_no, arg_min(arrived_at, record_no) AS arrived_at,
         customer_id, customer_name, mobile_number, region, email
  FROM (
    SELECT file_name, record_no, arrived_at, customer_id,
           CASE WHEN NULLIF(regexp_replace(customer_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(customer_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS customer_name,
           NULLIF(regexp_replace(mobile_number, '[^\p{Nd}]', '', 'g'), '') AS mobile_number,
           CASE WHEN NULLIF(regexp_replace(region, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(region, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS region,
           email
    FROM (
      SELECT file_name, record_no, arrived_at,
             CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN customer_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_name END AS customer_name,
             CASE WHEN mobile_number IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE mobile_number END AS mobile_number, CASE WHEN region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE region END AS region, CASE WHEN email IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE email END AS email
      FROM customer_feed
    ) raw
    WHERE customer_id IS NOT NULL AND mobile_number IS NOT NULL
  ) norm
  GROUP BY file_name, customer_id, customer_name, mobile_number, region, email
),
clean_orders AS (
  SELECT file_name, min(record_no) AS record_no, arg_min(arrived_at, record_no) AS arrived_at,
         order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount
  FROM (
    SELECT file_name, record_no, arrived_at, order_id,
           NULLIF(regexp_replace(mobile_number, '[^\p{Nd}]', '', 'g'), '') AS mobile_number,
           CASE WHEN regexp_full_match(regexp_replace(order_date_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN try_cast(regexp_extract(regexp_replace(order_date_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$', 1) || ' ' || coalesce(NULLIF(regexp_extract(regexp_replace(order_date_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$', 2), ''), '00:00:00') AS TIMESTAMP) END AS order_date_time,
           sku_id, CASE WHEN regexp_full_match(regexp_replace(sku_count, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(regexp_replace(sku_count, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38,18)) = floor(try_cast(regexp_replace(sku_count, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38,18))) THEN try_cast(try_cast(regexp_replace(sku_count, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38,18)) AS INTEGER) END AS sku_count, CASE WHEN regexp_full_match(regexp_replace(total_amount, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(total_amount, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,2)) END AS total_amount
    FROM (
      SELECT file_name, record_no, arrived_at,
             CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id, CASE WHEN mobile_number IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE mobile_number END AS mobile_number,
             CASE WHEN order_date_time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_date_time END AS order_date_time, CASE WHEN sku_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE sku_id END AS sku_id,
             CASE WHEN sku_count IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE sku_count END AS sku_count, CASE WHEN total_amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE total_amount END AS total_amount
      FROM order_feed
    ) raw
    WHERE order_id IS NOT NULL AND mobile_number IS NOT NULL AND order_date_time IS NOT NULL
      AND CASE WHEN regexp_full_match(regexp_replace(order_date_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN try_cast(regexp_extract(regexp_replace(order_date_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$', 1) || ' ' || coalesce(NULLIF(regexp_extract(regexp_replace(order_date_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$', 2), ''), '00:00:00') AS TIMESTAMP) END IS NOT NULL
  ) norm
  GROUP BY file_name, order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount
),
c_read AS (
  SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS rows_read,
         count(*) FILTER (WHERE CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END IS NULL OR CASE WHEN mobile_number IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE mobile_number END IS NULL) AS rows_dropped
  FROM customer_feed GROUP BY file_name),
o_read AS (
  SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS rows_read,
         count(*) FILTER (WHERE CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END IS NULL OR CASE WHEN mobile_number IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE mobile_number END IS NULL
                          OR CASE WHEN regexp_full_match(regexp_replace(CASE WHEN order_date_time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_date_time END, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN try_cast(regexp_extract(regexp_replace(CASE WHEN order_date_time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_date_time END, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$', 1) || ' ' || coalesce(NULLIF(regexp_extract(regexp_replace(CASE WHEN order_date_time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_date_time END, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$', 2), ''), '00:00:00') AS TIMESTAMP) END IS NULL) AS rows_dropped
  FROM order_feed GROUP BY file_name),
c_kept AS (SELECT file_name, count(*) AS rows_kept FROM clean_customers GROUP BY file_name),
o_kept AS (SELECT file_name, count(*) AS rows_kept FROM clean_orders GROUP BY file_name),
per_file AS (
  SELECT 'customers' AS feed, r.file_name, r.arrived_at, r.rows_read, r.rows_dropped,
         r.rows_read - r.rows_dropped - coalesce(k.rows_kept, 0) AS rows_duplicate,
         coalesce(k.rows_kept, 0) AS rows_kept
  FROM c_read r LEFT JOIN c_kept k USING (file_name)
  UNION ALL
  SELECT 'orders', r.file_name, r.arrived_at, r.rows_read, r.rows_dropped,
         r.rows_read - r.rows_dropped - coalesce(k.rows_kept, 0), coalesce(k.rows_kept, 0)
  FROM o_read r LEFT JOIN o_kept k USING (file_name))
SELECT * FROM per_file
