-- uses: judged_records
-- The times of loading are left out.
SELECT * EXCLUDE (created_at) FROM clean_customers
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM clean_customers)
           + row_number() OVER (ORDER BY raw_id),
       * EXCLUDE (raw_id, reject_reason), raw_id
FROM (SELECT * FROM judged_records QUALIFY raw_id = min(raw_id) OVER (PARTITION BY email))
ANTI JOIN clean_customers USING (email)
WHERE coalesce(reject_reason, 'EMAIL_DUPLICATE') = 'EMAIL_DUPLICATE'
