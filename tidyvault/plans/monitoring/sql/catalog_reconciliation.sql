-- uses: catalog_backup_types
SELECT c.log_id, catalog_id,
       CASE WHEN l.log_id IS NULL THEN 'NOT_IN_LOG'
            WHEN l.status <> 'SUCCEEDED' THEN 'NOT_SUCCEEDED'
            WHEN row_number() OVER (PARTITION BY c.log_id ORDER BY catalog_id) > 1 THEN 'REPEATED'
            WHEN c.database_name IS DISTINCT FROM l.database_name THEN 'NAME_DIFFERS'
            WHEN t.backup_type IS DISTINCT FROM if(l.backup_type = 'TEST', 'FULL', l.backup_type)
                THEN 'TYPE_DIFFERS'
            WHEN (abs(epoch_us(c.finished_at) - epoch_us(l.finished_at)) <= 5000000) IS NOT TRUE
                THEN 'TIME_DIFFERS'
       END AS finding
FROM backup_catalog c
JOIN catalog_backup_types t USING (catalog_id)
LEFT JOIN backup_log l ON l.log_id = c.log_id
QUALIFY finding IS NOT NULL
UNION ALL
SELECT log_id, NULL, 'MISSING_IN_CATALOG'
FROM backup_log ANTI JOIN backup_catalog USING (log_id)
WHERE status = 'SUCCEEDED'
