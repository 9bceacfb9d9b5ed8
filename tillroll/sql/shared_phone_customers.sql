-- Phones held by more than one customer.
SELECT mobile_number, count(*) AS customer_count, list_sort(list(customer_id)) AS customer_ids,
       max(customer_id) AS resolved_customer_id
FROM customer_master WHERE mobile_number IS NOT NULL
GROUP BY mobile_number HAVING count(*) > 1
