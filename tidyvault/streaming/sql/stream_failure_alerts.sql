SELECT DISTINCT log_id, database_name,
       if(backup_type = 'TEST', 'TEST_ERROR', 'BACKUP_ERROR') AS alert_type,
       left(concat(backup_type, ' backup failed: ', message), 500) AS description,
       event_at AS created_at, 'ACTIVE' AS status
FROM backup_events e ANTI JOIN backup_alerts USING (log_id)
WHERE e.status = 'FAILED'
