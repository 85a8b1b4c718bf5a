WITH ordered AS (
    SELECT *, row_number() OVER in_order AS place,
           count(*) FILTER (status = 'SUCCEEDED') OVER in_order AS successes,
           lead(log_id) OVER in_order AS next_log_id, lead(finished_at) OVER in_order AS next_finish
    FROM backup_log
    WHERE status IN ('FAILED', 'SUCCEEDED') AND backup_type <> 'TEST'
    WINDOW in_order AS (PARTITION BY database_name ORDER BY started_at, log_id)
)
SELECT database_name, first(log_id ORDER BY place) AS first_log_id,
       min(started_at) AS first_failed_at, count(*) AS failure_count,
       last(next_log_id ORDER BY place) AS recovery_log_id,
       last(next_finish ORDER BY place) AS recovered_at
FROM ordered
WHERE status = 'FAILED'
GROUP BY database_name, successes
