SELECT *, 1::BIGINT AS delta
FROM raw_customers WHERE (created_at < TIMESTAMP '2024-03-01') IS NOT TRUE
