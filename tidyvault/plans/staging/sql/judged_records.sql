-- uses: stage_customers
SELECT *,
       CASE WHEN first_name IS NULL THEN 'FIRST_NAME_MISSING'
            WHEN email IS NULL THEN 'EMAIL_MISSING'
            WHEN NOT regexp_full_match(email, '(?s).+@.+\..+') THEN 'EMAIL_INVALID'
            WHEN phone = '' THEN 'PHONE_MISSING'
            WHEN regexp_matches(phone, '\D') THEN 'PHONE_NOT_NUMERIC'
            WHEN length(phone) <> 11 THEN 'PHONE_BAD_LENGTH'
            WHEN birth_date IS NULL THEN 'BIRTH_DATE_INVALID'
            WHEN count(*) OVER (PARTITION BY email) > 1 THEN 'EMAIL_DUPLICATE'
       END AS reject_reason
FROM stage_customers
