WITH counted AS (
    SELECT *, CASE WHEN status = 'SUCCEEDED' AND finished_at <= TIMESTAMP '2024-04-01'
                   THEN finished_at END AS done_at,
           max(done_at) OVER (PARTITION BY database_name) AS last_done_at
    FROM backup_log
    WHERE backup_type IN ('FULL', 'DIFFERENTIAL') AND started_at <= TIMESTAMP '2024-04-01'
)
SELECT database_name, max(done_at) AS last_backup_at,
       max(done_at) FILTER (backup_type = 'FULL') AS last_full_at,
       count(*) FILTER (status = 'FAILED' AND (started_at > last_done_at) IS NOT FALSE)
           AS failures_since,
       count(*) FILTER (status = 'STARTED') AS unfinished_count,
       CASE WHEN last_full_at IS NULL THEN 'NEVER'
            WHEN last_backup_at < TIMESTAMP '2024-03-31' THEN 'OVERDUE' ELSE 'CURRENT' END AS health
FROM (SELECT DISTINCT database_name FROM backup_log) LEFT JOIN counted USING (database_name)
GROUP BY database_name
