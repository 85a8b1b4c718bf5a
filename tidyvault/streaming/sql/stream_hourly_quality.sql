-- uses: unusable_fields
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (bad_email) AS invalid_email_count,
       count(*) FILTER (bad_phone) AS invalid_phone_count,
       count(*) FILTER (bad_date) AS invalid_date_count
FROM unusable_fields JOIN raw_customers USING (raw_id)
WHERE created_at IS NOT NULL
GROUP BY ALL
