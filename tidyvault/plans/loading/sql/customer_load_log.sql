-- uses: monthly_verdicts, prefixed_phones
-- The descriptions are left out.
WITH seen AS (
    SELECT run_no, is_valid, phone_prefixed,
           is_valid AND email NOT IN (SELECT email FROM clean_customers)
               AND run_no = min(run_no) FILTER (is_valid) OVER (PARTITION BY email) AS is_appended
    FROM monthly_verdicts
    JOIN prefixed_phones USING (raw_id)
    JOIN (VALUES (1, 2), (2, 3), (3, 3)) AS runs(run_no, month_no) USING (month_no)
), totals AS (
    SELECT run_no, count(is_valid) AS staged, count(*) FILTER (phone_prefixed) AS prefixed,
           count(*) FILTER (NOT is_valid) AS rejected, count(*) FILTER (is_appended) AS appended
    FROM (VALUES (1), (2), (3)) AS runs(run_no) LEFT JOIN seen USING (run_no)
    GROUP BY run_no
), logged AS (
    SELECT run_no,
           [0, lag(staged, 1, 0) OVER (ORDER BY run_no), lag(rejected, 1, 0) OVER (ORDER BY run_no),
            staged, prefixed, staged, rejected, appended, appended, 0] AS counts
    FROM totals
)
SELECT run_no, unnest(range(1, 11))::INTEGER AS step_no,
       unnest(['START', 'CLEAR_STAGING', 'CLEAR_REJECT', 'LOAD_STAGING', 'PREFIX_PHONE',
               'VALIDATE', 'LOAD_REJECT', 'INSERT_AUDIT', 'LOAD_CLEAN', 'END']) AS step,
       unnest(counts) AS row_count
FROM logged
