SELECT regexp_replace(regexp_replace(string_split(message, chr(10))[1], '''[^'']*''', '?', 'g'),
                      '\d+', '#', 'g') AS cause,
       count(*) AS failure_count, count(DISTINCT database_name) AS database_count,
       min(started_at) AS first_at, max(started_at) AS last_at
FROM backup_log
WHERE status = 'FAILED'
GROUP BY ALL
