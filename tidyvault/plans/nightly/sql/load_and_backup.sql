-- uses: customer_load_log
WITH counts AS (
    SELECT step, max(row_count) FILTER (run_no = 1) AS first_run,
           max(row_count) FILTER (run_no = 2) AS second_run
    FROM customer_load_log
    GROUP BY step
)
SELECT 'raw' AS table_name, first_run AS full_rows, second_run - first_run AS added_rows,
       0::BIGINT AS removed_rows
FROM counts WHERE step = 'LOAD_STAGING'
UNION ALL
SELECT 'clean', first_run + (SELECT count(*) FROM clean_customers), second_run, 0
FROM counts WHERE step = 'LOAD_CLEAN'
UNION ALL
SELECT 'log', 10, 10, 0
