-- uses: unusable_fields
SELECT column_name,
       regexp_replace(regexp_replace(received, '\d', '9', 'g'), '[A-Za-z]', 'A', 'g') AS pattern,
       count(*) AS row_count, count(*) FILTER (fails) AS failing_count
FROM (
    SELECT unnest(['phone', 'birth_date']) AS column_name, unnest([phone, birth_date]) AS received,
           unnest([bad_phone, bad_date]) AS fails
    FROM raw_customers JOIN unusable_fields USING (raw_id)
)
GROUP BY ALL
