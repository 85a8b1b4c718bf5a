-- uses: rows_in_runs
WITH runs AS (
    SELECT start_log_id AS log_id, list(step ORDER BY log_id) AS steps,
           list(row_count ORDER BY log_id) AS n,
           steps IS NOT DISTINCT FROM [
               'START', 'CLEAR_STAGING', 'CLEAR_REJECT', 'LOAD_STAGING', 'PREFIX_PHONE',
               'VALIDATE', 'LOAD_REJECT', 'INSERT_AUDIT', 'LOAD_CLEAN', 'END'] AS regular
    FROM rows_in_runs
    GROUP BY start_log_id
), compared AS (
    SELECT *, lag(if(regular, n, NULL)) OVER (ORDER BY log_id) AS earlier FROM runs
)
SELECT log_id, 'OUTSIDE_INSERT' AS finding
FROM etl_log ANTI JOIN rows_in_runs USING (log_id) WHERE step = 'INSERT_AUDIT'
UNION ALL SELECT log_id, 'BAD_SEQUENCE' FROM runs WHERE steps[-1] = 'END' AND NOT regular
UNION ALL SELECT log_id, 'VALIDATE_MISMATCH' FROM runs WHERE regular AND n[6] <> n[4]
UNION ALL SELECT log_id, 'AUDIT_MISMATCH' FROM runs WHERE regular AND n[8] <> n[9]
UNION ALL SELECT log_id, 'CARRY_MISMATCH' FROM compared
          WHERE regular AND (n[2] <> earlier[4] OR n[3] <> earlier[7])
