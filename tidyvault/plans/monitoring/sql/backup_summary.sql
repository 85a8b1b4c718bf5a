SELECT database_name, backup_type, status, count(*) AS row_count FROM backup_log GROUP BY ALL
ORDER BY ALL
