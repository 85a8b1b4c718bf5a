-- The paths are left out.
SELECT table_name, 'customer_hub' AS database_name, 'FULL' AS backup_type, 'SUCCEEDED' AS status,
       TIMESTAMP '2024-04-01 23:00:00' AS started_at, row_count
FROM (
    SELECT 'raw_customers' AS table_name, count(*) AS row_count FROM raw_customers
    UNION ALL SELECT 'clean_customers', count(*) FROM clean_customers
    UNION ALL SELECT 'customer_states', count(*) FROM customer_states
    UNION ALL SELECT 'etl_log', count(*) FROM etl_log
)
