SELECT database_name, backup_type, max(finished_at) AS last_backup_at
FROM backup_log WHERE status = 'SUCCEEDED' GROUP BY ALL
ORDER BY ALL
