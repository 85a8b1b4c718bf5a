-- uses: stage_customers
SELECT raw_id, first_name FROM stage_customers
