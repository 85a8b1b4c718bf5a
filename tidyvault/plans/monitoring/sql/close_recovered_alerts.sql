SELECT a.alert_id, a.log_id, if(s.log_id IS NULL, a.status, 'CLOSED') AS status,
       s.log_id AS closed_by_log_id
FROM backup_alerts a
LEFT JOIN backup_log f ON a.status = 'ACTIVE' AND f.log_id = a.log_id AND f.status = 'FAILED'
LEFT JOIN backup_log s ON s.status = 'SUCCEEDED' AND s.database_name = f.database_name
                      AND s.backup_type = f.backup_type AND s.started_at > f.started_at
QUALIFY row_number() OVER (PARTITION BY a.alert_id ORDER BY s.started_at, s.log_id) = 1
