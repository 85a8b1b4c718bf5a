-- uses: rows_in_runs
SELECT start_log_id,
       CASE last(step ORDER BY log_id)
           WHEN 'END' THEN 'SUCCEEDED' WHEN 'ERROR' THEN 'FAILED' ELSE 'INTERRUPTED' END AS outcome,
       first(created_at ORDER BY log_id) AS started_at,
       last(created_at ORDER BY log_id) AS ended_at,
       count(*) AS step_count,
       last(row_count ORDER BY log_id) FILTER (step = 'LOAD_STAGING') AS staged_count,
       last(row_count ORDER BY log_id) FILTER (step = 'LOAD_REJECT') AS reject_count,
       last(row_count ORDER BY log_id) FILTER (step = 'LOAD_CLEAN') AS loaded_count,
       last(description) FILTER (step = 'ERROR') AS error_text
FROM rows_in_runs
GROUP BY start_log_id
