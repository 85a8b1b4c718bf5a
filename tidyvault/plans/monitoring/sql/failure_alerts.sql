-- The time of raising is left out.
SELECT (SELECT coalesce(max(alert_id), 0) FROM backup_alerts)
           + row_number() OVER (ORDER BY log_id) AS alert_id,
       log_id, database_name, if(backup_type = 'TEST', 'TEST_ERROR', 'BACKUP_ERROR') AS alert_type,
       left(concat(backup_type, ' backup failed: ', message), 500) AS description,
       'ACTIVE' AS status
FROM backup_log l ANTI JOIN backup_alerts USING (log_id)
WHERE l.status = 'FAILED'
