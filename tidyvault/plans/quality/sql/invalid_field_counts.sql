-- uses: unusable_fields
SELECT count(*) FILTER (bad_email) AS invalid_email_count,
       count(*) FILTER (bad_phone) AS invalid_phone_count,
       count(*) FILTER (bad_date) AS invalid_date_count
FROM unusable_fields
