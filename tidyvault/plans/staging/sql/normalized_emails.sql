-- uses: stage_customers
SELECT raw_id, email FROM stage_customers
