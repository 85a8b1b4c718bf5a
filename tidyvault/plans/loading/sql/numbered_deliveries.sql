SELECT (SELECT coalesce(max(raw_id), 0) FROM raw_customers)
           + row_number() OVER (ORDER BY batch_id, row_no) AS raw_id, *
FROM (SELECT DISTINCT batch_id, row_no FROM customer_batches)
