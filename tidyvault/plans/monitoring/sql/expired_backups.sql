WITH anchors AS (
    SELECT * FROM backup_catalog WHERE type_code = 'D' AND finished_at <= TIMESTAMP '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY database_name
        ORDER BY finished_at DESC, catalog_id DESC) = 1
)
SELECT c.catalog_id, c.database_name, c.size_bytes, a.catalog_id AS anchor_catalog_id
FROM backup_catalog c
JOIN anchors a ON a.database_name = c.database_name AND c.finished_at < a.finished_at
