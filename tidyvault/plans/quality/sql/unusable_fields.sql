-- uses: stage_customers
SELECT raw_id, regexp_full_match(email, '(?s).+@.+\..+') IS NOT TRUE AS bad_email,
       NOT regexp_full_match(phone, '\d{11}') AS bad_phone, birth_date IS NULL AS bad_date
FROM stage_customers
