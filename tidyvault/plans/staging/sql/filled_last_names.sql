-- uses: stage_customers
SELECT raw_id, last_name FROM stage_customers
