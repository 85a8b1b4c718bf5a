SELECT *, TIMESTAMP '2024-04-20' AS created_at FROM customer_batches
