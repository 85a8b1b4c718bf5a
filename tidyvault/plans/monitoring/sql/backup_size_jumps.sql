SELECT catalog_id, database_name, size_bytes,
       lag(size_bytes) OVER (PARTITION BY database_name ORDER BY finished_at, catalog_id)
           AS previous_size_bytes,
       CASE WHEN 2::HUGEINT * size_bytes < previous_size_bytes THEN 'SHRANK'
            WHEN size_bytes > 2::HUGEINT * previous_size_bytes THEN 'GREW' END AS direction
FROM backup_catalog
WHERE type_code = 'D' AND database_name IS NOT NULL AND finished_at IS NOT NULL
  AND size_bytes IS NOT NULL
QUALIFY direction IS NOT NULL
