-- uses: unknown_customers
SELECT 1::BIGINT AS log_id, 'INSERT_AUDIT' AS step, count(*) AS row_count FROM unknown_customers
UNION ALL
SELECT 2, 'INSERT_AUDIT', 0
