-- uses: judged_records
WITH marked AS (
    SELECT j.email, j.phone, j.city, created_at, raw_id,
           lag([j.phone, j.city]) OVER (PARTITION BY j.email ORDER BY created_at, raw_id)
               IS DISTINCT FROM [j.phone, j.city] AS begins
    FROM judged_records j JOIN raw_customers USING (raw_id)
    WHERE coalesce(reject_reason, 'EMAIL_DUPLICATE') = 'EMAIL_DUPLICATE' AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY email ORDER BY created_at, raw_id)
                  AS version_no
    FROM marked
)
SELECT email, version_no, phone, city, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY email ORDER BY version_no) AS valid_to,
       count(*) AS record_count
FROM numbered
GROUP BY email, version_no, phone, city
