-- Units per SKU, region of the phone's greatest customer id, and month of the line.
SELECT l.sku_id, c.region, strftime(l.order_date_time, '%Y-%m') AS month,
       CAST(sum(coalesce(l.sku_count, 0)) AS BIGINT) AS units
FROM order_master l
LEFT JOIN (SELECT mobile_number, region FROM customer_master
           QUALIFY row_number() OVER (PARTITION BY mobile_number ORDER BY customer_id DESC, region DESC NULLS LAST) = 1) c
  ON l.mobile_number = c.mobile_number
GROUP BY ALL
