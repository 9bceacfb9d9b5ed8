-- Orders whose lines disagree on total, time or phone.
SELECT order_id, count(*) AS line_count, count(DISTINCT total_amount) AS amount_values,
       count(DISTINCT order_date_time) AS time_values, count(DISTINCT mobile_number) AS phone_values,
       count(DISTINCT strftime(order_date_time, '%Y-%m')) AS months_spanned
FROM order_master GROUP BY order_id
HAVING count(DISTINCT total_amount) > 1 OR count(DISTINCT order_date_time) > 1
    OR count(DISTINCT mobile_number) > 1
