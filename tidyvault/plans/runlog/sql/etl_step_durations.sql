-- uses: rows_in_runs
SELECT step, count(*) AS duration_count, avg(seconds) AS mean_seconds,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM (
    SELECT step,
           (epoch_us(created_at)
            - lag(epoch_us(created_at)) OVER (PARTITION BY start_log_id ORDER BY log_id)) / 1e6
               AS seconds
    FROM rows_in_runs
)
WHERE step IS NOT NULL AND seconds >= 0
GROUP BY step
