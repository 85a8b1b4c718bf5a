WITH usable AS (
    SELECT * FROM backup_log
    WHERE database_name = 'customer_hub' AND status = 'SUCCEEDED'
      AND backup_type IN ('FULL', 'DIFFERENTIAL') AND finished_at >= started_at
), lags AS (
    SELECT created_at, (epoch_us(min(finished_at)) - epoch_us(created_at)) / 1e6 AS lag_seconds
    FROM raw_customers LEFT JOIN usable ON started_at >= created_at
    WHERE created_at IS NOT NULL
    GROUP BY raw_id, created_at
)
SELECT created_at::DATE AS received_on, count(*) AS row_count,
       count(*) - count(lag_seconds) AS unprotected_count,
       avg(lag_seconds) AS mean_lag_seconds, max(lag_seconds) AS max_lag_seconds
FROM lags
GROUP BY ALL
