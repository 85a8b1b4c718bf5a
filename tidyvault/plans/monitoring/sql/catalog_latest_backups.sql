-- uses: catalog_backup_types
SELECT database_name, c.type_code, backup_type, max(finished_at) AS last_backup_at
FROM backup_catalog c JOIN catalog_backup_types USING (catalog_id)
WHERE database_name = 'customer_hub'
GROUP BY ALL
ORDER BY backup_type NULLS FIRST
