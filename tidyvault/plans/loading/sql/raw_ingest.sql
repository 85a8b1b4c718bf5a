SELECT * FROM raw_customers
UNION ALL
SELECT (SELECT coalesce(max(raw_id), 0) FROM raw_customers)
           + row_number() OVER (ORDER BY batch_id, row_no),
       first_name, last_name, email, phone, birth_date, city, TIMESTAMP '2024-04-20'
FROM (SELECT DISTINCT * FROM customer_batches)
WHERE batch_id NOT IN (
    SELECT batch_id FROM customer_batches
    WHERE greatest(length(first_name), length(last_name), length(city)) > 50
       OR length(email) > 100 OR greatest(length(phone), length(birth_date)) > 30
)
