-- uses: stage_customers
SELECT raw_id, regexp_full_match(email, '(?s).+@.+\..+') IS FALSE AS email_invalid
FROM stage_customers
