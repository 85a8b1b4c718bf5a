WITH usable AS (
    SELECT *, row_number() OVER (ORDER BY finished_at, catalog_id) AS place
    FROM backup_catalog
    WHERE database_name IS NOT NULL AND finished_at <= TIMESTAMP '2024-03-15 12:00:00'
), fulls AS (
    SELECT * FROM usable WHERE type_code = 'D'
    QUALIFY place = max(place) OVER (PARTITION BY database_name)
), bases AS (
    SELECT * FROM fulls
    UNION ALL
    SELECT u.* FROM usable u JOIN fulls f ON u.database_name = f.database_name
    WHERE u.type_code = 'I' AND u.started_at >= f.finished_at AND u.place > f.place
    QUALIFY u.place = max(u.place) OVER (PARTITION BY u.database_name)
), steps AS (
    SELECT * FROM bases
    UNION ALL
    SELECT * FROM usable u
    WHERE type_code = 'L'
      AND place > (SELECT max(place) FROM bases b WHERE b.database_name = u.database_name)
)
SELECT database_name, row_number() OVER (PARTITION BY database_name ORDER BY place) AS step_no,
       catalog_id, type_code, finished_at
FROM steps
