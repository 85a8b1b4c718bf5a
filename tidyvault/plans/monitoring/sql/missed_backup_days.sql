WITH watched AS (
    SELECT database_name,
           unnest(generate_series(min(started_at)::DATE, max(started_at)::DATE,
               INTERVAL 1 DAY))::DATE
               AS day
    FROM backup_log
    GROUP BY database_name
), missed AS (
    SELECT w.database_name, day, count(*) FILTER (status = 'FAILED') AS failures,
           day - row_number() OVER (PARTITION BY w.database_name ORDER BY day)::INTEGER AS stretch
    FROM watched w
    LEFT JOIN backup_log l
           ON l.database_name = w.database_name AND started_at::DATE = day AND backup_type = 'FULL'
    GROUP BY w.database_name, day
    HAVING count(*) FILTER (status = 'SUCCEEDED') = 0
)
SELECT database_name, min(day) AS first_day, max(day) AS last_day, count(*) AS day_count,
       sum(failures)::BIGINT AS failed_count
FROM missed
GROUP BY database_name, stretch
