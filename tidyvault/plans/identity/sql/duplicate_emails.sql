-- uses: stage_customers
SELECT email, count(*) AS row_count, min(raw_id) AS first_raw_id, max(raw_id) AS last_raw_id,
       count(DISTINCT nullif(phone, '')) AS phone_count,
       count(DISTINCT birth_date) AS birth_date_count
FROM stage_customers
GROUP BY email
HAVING count(email) > 1
