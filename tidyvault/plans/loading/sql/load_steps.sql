-- uses: validate_customers, prefixed_phones, unknown_customers
WITH totals AS (
    SELECT count(*) AS staged, count(*) FILTER (phone_prefixed) AS prefixed,
           count(reject_reason) AS rejected, (SELECT count(*) FROM unknown_customers) AS appended
    FROM validate_customers JOIN prefixed_phones USING (raw_id)
)
SELECT unnest(range(1, 11)) AS log_id,
       unnest(['START', 'CLEAR_STAGING', 'CLEAR_REJECT', 'LOAD_STAGING', 'PREFIX_PHONE',
               'VALIDATE', 'LOAD_REJECT', 'INSERT_AUDIT', 'LOAD_CLEAN', 'END']) AS step,
       unnest([0, 0, 0, staged, prefixed, staged, rejected, appended, appended, 0]) AS row_count
FROM totals
ORDER BY log_id
