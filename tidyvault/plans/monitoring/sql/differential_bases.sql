SELECT d.catalog_id, d.database_name, f.catalog_id AS base_catalog_id,
       d.size_bytes / nullif(f.size_bytes, 0) AS size_ratio
FROM backup_catalog d
LEFT JOIN backup_catalog f
       ON f.type_code = 'D' AND f.database_name = d.database_name AND f.finished_at <= d.started_at
WHERE d.type_code = 'I'
QUALIFY row_number() OVER (PARTITION BY d.catalog_id
    ORDER BY f.finished_at DESC, f.catalog_id DESC) = 1
