-- uses: judged_records
WITH copies AS (
    SELECT j.*, row_number() OVER (ORDER BY created_at NULLS FIRST, raw_id) AS newness
    FROM judged_records j JOIN raw_customers USING (raw_id)
    WHERE reject_reason = 'EMAIL_DUPLICATE'
)
SELECT arg_max(first_name, newness) AS first_name,
       coalesce(arg_max(last_name, newness) FILTER (last_name <> 'Unknown'), 'Unknown')
           AS last_name,
       email, arg_max(phone, newness) AS phone, arg_max(birth_date, newness) AS birth_date,
       arg_max(city, newness) FILTER (city <> '') AS city,
       arg_max(raw_id, newness) AS source_raw_id,
       count(*) AS merged_count, count(DISTINCT birth_date) > 1 AS needs_review
FROM copies
GROUP BY email
