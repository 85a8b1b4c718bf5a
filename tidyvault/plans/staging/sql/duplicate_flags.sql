-- uses: stage_customers
SELECT raw_id, count(email) OVER (PARTITION BY email) > 1 AS is_duplicate FROM stage_customers
