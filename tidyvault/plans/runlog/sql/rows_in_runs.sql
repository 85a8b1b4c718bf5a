WITH since_start AS (
    SELECT *, max(log_id) FILTER (step = 'START') OVER (ORDER BY log_id) AS start_log_id
    FROM etl_log
)
SELECT * FROM since_start
WHERE start_log_id IS NOT NULL
QUALIFY log_id <= coalesce(
    min(log_id) FILTER (step IN ('END', 'ERROR')) OVER (PARTITION BY start_log_id), log_id)
