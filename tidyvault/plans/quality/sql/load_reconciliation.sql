-- uses: judged_records
SELECT raw_id,
       CASE WHEN reject_reason IS NOT NULL THEN 'REJECTED'
            WHEN customer_id IS NOT NULL THEN 'SKIPPED_KNOWN' ELSE 'LOADED' END AS outcome,
       reject_reason, customer_id AS known_customer_id
FROM judged_records LEFT JOIN clean_customers USING (email)
