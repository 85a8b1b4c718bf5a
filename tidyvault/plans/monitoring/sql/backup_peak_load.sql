WITH timed AS (
    SELECT *, date_trunc('hour', started_at) AS hour_start
    FROM backup_log WHERE finished_at > started_at
), instants AS (
    SELECT hour_start, started_at AS instant
    FROM timed UNION SELECT hour_start, hour_start FROM timed
), levels AS (
    SELECT i.hour_start, instant, count(log_id) AS running
    FROM instants i LEFT JOIN timed ON started_at <= instant AND instant < finished_at
    GROUP BY ALL
)
SELECT hour_start, (SELECT count(*) FROM timed t WHERE t.hour_start = l.hour_start)
       AS started_count,
       max(running) AS peak_running, first(instant ORDER BY running DESC, instant) AS peak_at
FROM levels l
GROUP BY hour_start
