-- uses: validate_customers, clean_after_load
SELECT count(*) AS raw_count, count(*) AS staged_count,
       (SELECT count(*) FROM clean_after_load) AS clean_count, count(reject_reason) AS reject_count
FROM validate_customers
