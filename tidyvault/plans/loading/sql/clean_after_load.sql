-- uses: appended_customers
SELECT * EXCLUDE (created_at) FROM clean_customers UNION ALL SELECT * FROM appended_customers
