-- uses: accepted_records
SELECT (SELECT count(*) FROM clean_customers) AS removed_count, count(*) AS loaded_count
FROM accepted_records
