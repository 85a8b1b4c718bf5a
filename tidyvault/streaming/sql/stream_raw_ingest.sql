SELECT DISTINCT * FROM customer_batches
