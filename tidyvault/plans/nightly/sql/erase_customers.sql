-- uses: judged_records, clean_after_load
WITH erased AS (
    SELECT lower(replace(nullif(trim(email, ' '), ''), 'İ', 'i')) AS email
    FROM customer_states ANTI JOIN (FROM customer_states WHERE state_no = 3) USING (customer_id)
    WHERE state_no = 1 AND customer_id IS NOT NULL
    EXCEPT
    SELECT email FROM judged_records GROUP BY email HAVING count(DISTINCT birth_date) > 20
), held AS (
    SELECT unnest(['raw', 'staging', if(reject_reason IS NULL, NULL, 'reject')]) AS layer, email
    FROM judged_records
    UNION ALL
    SELECT 'clean', lower(replace(trim(email, ' '), 'İ', 'i')) FROM clean_after_load
)
SELECT table_name, count(erased.email) AS erased_count, count(layer) - erased_count AS kept_count,
       kept_count AS restored_count, kept_count AS reloaded_count
FROM (VALUES ('raw'), ('staging'), ('reject'), ('clean')) AS layers(table_name)
LEFT JOIN held ON layer = table_name
LEFT JOIN erased USING (email)
GROUP BY table_name
