-- uses: field_values
WITH top AS (
    SELECT column_name, received AS top_value, count(*) AS top_count
    FROM field_values
    WHERE trim(received, ' ') <> ''
    GROUP BY column_name, received
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, received) = 1
)
SELECT column_name,
       count(raw_id) - count(received) AS null_count,
       count(*) FILTER (regexp_full_match(received, ' *')) AS blank_count,
       count(*) FILTER ((received LIKE ' %' OR received LIKE '% ')
           AND regexp_matches(received, '[^ ]'))
           AS padded_count,
       count(DISTINCT received) AS distinct_count,
       max(length(received))::INTEGER AS max_length,
       any_value(top_value) AS top_value,
       coalesce(any_value(top_count), 0) AS top_count
FROM field_values LEFT JOIN top USING (column_name)
GROUP BY column_name
