-- uses: field_values
SELECT column_name,
       count(raw_id) FILTER (received IS NOT DISTINCT FROM staged) AS unchanged_count,
       count(*) FILTER (received <> staged) AS rewritten_count,
       count(received) FILTER (staged IS NULL) AS nulled_count,
       count(staged) FILTER (received IS NULL) AS filled_count
FROM field_values
GROUP BY column_name
