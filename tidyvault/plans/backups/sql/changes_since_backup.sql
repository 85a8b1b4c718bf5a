WITH row_sets AS (
    SELECT customer_id,
           list(fields ORDER BY fields) FILTER (state_no = 1) AS old,
           list(fields ORDER BY fields) FILTER (state_no = 3) AS new
    FROM (
        SELECT DISTINCT state_no, customer_id,
               [first_name, last_name, email, phone, birth_date::VARCHAR, city] AS fields
        FROM customer_states
        WHERE customer_id IS NOT NULL
    )
    GROUP BY customer_id
)
SELECT customer_id,
       CASE WHEN old IS NULL THEN 'ADDED' WHEN new IS NULL THEN 'REMOVED'
            WHEN len(old) = 1 AND len(new) = 1 THEN 'CHANGED' ELSE 'AMBIGUOUS' END AS change_type,
       CASE WHEN change_type = 'CHANGED' THEN array_to_string(
           list_filter(['first_name', 'last_name', 'email', 'phone', 'birth_date', 'city'],
                       lambda name, i: old[1][i] IS DISTINCT FROM new[1][i]), ',')
       END AS changed_columns
FROM row_sets
WHERE old IS DISTINCT FROM new
