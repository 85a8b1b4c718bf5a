-- uses: differential_backup
SELECT state_no,
       (SELECT count(*) FROM customer_states WHERE state_no = 1) AS backup_rows,
       (SELECT count(*) FROM customer_states s WHERE s.state_no = states.state_no) AS live_rows,
       coalesce(sum(-delta) FILTER (delta < 0), 0)::BIGINT AS only_in_backup,
       coalesce(sum(delta) FILTER (delta > 0), 0)::BIGINT AS only_in_live,
       count(delta) = 0 AS identical
FROM (VALUES (1), (2), (3)) AS states(state_no) LEFT JOIN differential_backup USING (state_no)
GROUP BY state_no
