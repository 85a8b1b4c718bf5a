-- uses: differential_backup
WITH sizes AS (
    SELECT count(*) AS hub_later, count(*) FILTER (created_at < TIMESTAMP '2024-03-01') AS hub,
           (SELECT count(*) FROM customer_states WHERE state_no = 1) AS branch,
           (SELECT count(*) FROM customer_states WHERE state_no = 3) AS branch_later,
           (SELECT coalesce(sum(abs(delta)), 0) FROM differential_backup WHERE state_no = 3)::BIGINT
               AS branch_changes
    FROM raw_customers
)
SELECT log_id::BIGINT AS log_id, database_name, backup_type, status,
       base_log_id::BIGINT AS base_log_id,
       [hub, NULL, branch, NULL, hub_later - hub, branch_changes][log_id] AS row_count,
       if(status = 'FAILED', 'BACKUP_ERROR', NULL) AS alert_type,
       [hub, NULL, branch, NULL, hub_later, branch_later][log_id] AS restored_rows
FROM sizes, (VALUES (1, 'customer_hub', 'FULL', 'SUCCEEDED', NULL),
                    (2, 'branch', 'DIFFERENTIAL', 'FAILED', NULL),
                    (3, 'branch', 'FULL', 'SUCCEEDED', NULL),
                    (4, 'archive', 'FULL', 'FAILED', NULL),
                    (5, 'customer_hub', 'DIFFERENTIAL', 'SUCCEEDED', 1),
                    (6, 'branch', 'DIFFERENTIAL', 'SUCCEEDED', 3))
     AS attempts(log_id, database_name, backup_type, status, base_log_id)
