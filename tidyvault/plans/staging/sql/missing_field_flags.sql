-- uses: stage_customers
SELECT raw_id, first_name IS NULL AS first_name_missing, email IS NULL AS email_missing,
       phone = '' AS phone_missing
FROM stage_customers
