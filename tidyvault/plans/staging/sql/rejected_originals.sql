-- uses: validate_customers
SELECT * EXCLUDE (created_at)
FROM raw_customers JOIN validate_customers USING (raw_id)
WHERE reject_reason IS NOT NULL
