-- Raw names and regions with their cleaned form.
SELECT DISTINCT field, raw_value, CASE WHEN NULLIF(regexp_replace(raw_value, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(raw_value, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS cleaned
FROM (SELECT 'customer_name' AS field, customer_name AS raw_value FROM customer_feed
      UNION ALL SELECT 'region', region FROM customer_feed) v
WHERE raw_value IS NOT NULL
