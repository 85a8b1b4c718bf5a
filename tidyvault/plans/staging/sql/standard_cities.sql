-- uses: stage_customers
SELECT raw_id, city FROM stage_customers
