-- uses: backup_run_log
WITH completed AS (
    SELECT l.* REPLACE (e.status AS status, e.message AS message, e.finished_at AS finished_at)
    FROM backup_log l JOIN backup_run_log e ON e.log_id = l.log_id
    WHERE l.status = 'STARTED' AND e.status <> 'STARTED'
)
SELECT * FROM backup_log ANTI JOIN completed USING (log_id)
UNION ALL
SELECT * FROM completed
UNION ALL
SELECT * REPLACE (coalesce(started_at, finished_at) AS started_at)
FROM backup_run_log ANTI JOIN backup_log USING (log_id)
