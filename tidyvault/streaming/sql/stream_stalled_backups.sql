-- uses: backup_run_log
SELECT log_id, database_name, started_at, finished_at,
       if(finished_at IS NULL, 'UNFINISHED', 'SLOW') AS stall_type
FROM backup_run_log
WHERE coalesce(finished_at, (SELECT max(event_at) FROM backup_events))
    > started_at + INTERVAL 1 HOUR
