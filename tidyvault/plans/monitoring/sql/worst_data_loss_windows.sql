WITH databases AS (
    SELECT database_name, least(min(started_at), TIMESTAMP '2024-04-01') AS first_seen
    FROM backup_log GROUP BY database_name
), peaks AS (
    SELECT database_name, log_id, started_at, finished_at
    FROM backup_log
    WHERE status = 'SUCCEEDED' AND backup_type IN ('FULL', 'DIFFERENTIAL')
      AND finished_at BETWEEN started_at AND TIMESTAMP '2024-04-01'
    UNION ALL SELECT database_name, NULL, NULL, TIMESTAMP '2024-04-01' FROM databases
), exposed AS (
    SELECT *, (epoch_us(finished_at) - epoch_us(coalesce(max(started_at) OVER earlier, first_seen)))
              / 1e6 AS exposure
    FROM peaks JOIN databases USING (database_name)
    WINDOW earlier AS (PARTITION BY database_name ORDER BY finished_at, log_id NULLS LAST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT database_name, count(log_id) AS backup_count, max(exposure) AS worst_loss_seconds,
       first(finished_at ORDER BY exposure DESC, finished_at) AS worst_until,
       count(*) FILTER (exposure > 26 * 3600) AS breach_count, backup_count = 0 AS is_unprotected
FROM exposed
GROUP BY database_name
