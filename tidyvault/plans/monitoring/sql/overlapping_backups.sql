WITH timed AS (SELECT * FROM backup_log WHERE finished_at > started_at)
SELECT a.log_id, a.database_name, count(*) AS overlap_count
FROM timed a
JOIN timed b ON a.database_name = b.database_name AND a.log_id <> b.log_id
            AND a.started_at < b.finished_at AND b.started_at < a.finished_at
GROUP BY ALL
