WITH attempts(log_id, backup_type, status, base_log_id, state, base_state) AS (VALUES
    (1, 'FULL', 'SUCCEEDED', NULL, 1, NULL),
    (2, 'FULL', 'STARTED', NULL, NULL, NULL),
    (3, 'DIFFERENTIAL', 'SUCCEEDED', 1, 2, 1),
    (4, 'FULL', 'SUCCEEDED', NULL, 2, NULL),
    (5, 'DIFFERENTIAL', 'SUCCEEDED', 4, 3, 2)
), net AS (
    SELECT log_id, s.* EXCLUDE (state_no), sum(if(state_no = state, 1, -1)) AS delta
    FROM attempts JOIN customer_states s ON state_no IN (state, base_state)
    GROUP BY ALL
)
SELECT log_id::BIGINT AS log_id, backup_type, status, base_log_id::BIGINT AS base_log_id,
       if(status = 'STARTED', NULL, sum(greatest(delta, 0)))::BIGINT AS added_rows,
       if(status = 'STARTED', NULL, sum(greatest(-delta, 0)))::BIGINT AS removed_rows
FROM attempts LEFT JOIN net USING (log_id)
GROUP BY log_id, backup_type, status, base_log_id
