-- uses: appended_customers, stage_customers
-- The time of the load is left out.
SELECT * EXCLUDE (created_at) FROM clean_customers
UNION ALL
SELECT * FROM appended_customers
WHERE NOT EXISTS (
    FROM stage_customers s
    WHERE greatest(length(s.first_name), length(s.last_name), length(s.city)) > 50
       OR length(s.email) > 100 OR length(s.phone) > 20
)
