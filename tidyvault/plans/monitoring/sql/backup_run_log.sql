SELECT * EXCLUDE (event_at),
       min(event_at) FILTER (status = 'STARTED') OVER (PARTITION BY log_id) AS started_at,
       max(event_at) FILTER (status <> 'STARTED') OVER (PARTITION BY log_id) AS finished_at
FROM backup_events
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY status
    = 'STARTED', event_at DESC, status) = 1
