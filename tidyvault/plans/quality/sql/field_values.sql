-- uses: stage_customers
SELECT unnest(['first_name', 'last_name', 'email', 'phone', 'birth_date', 'city']) AS column_name,
       raw_id,
       unnest([r.first_name, r.last_name, r.email, r.phone, r.birth_date, r.city]) AS received,
       unnest([s.first_name, s.last_name, s.email, s.phone, s.birth_date::VARCHAR, s.city])
           AS staged
FROM raw_customers r JOIN stage_customers s USING (raw_id)
UNION ALL
-- A row without an id keeps each field present when the table is empty.
SELECT unnest(['first_name', 'last_name', 'email', 'phone', 'birth_date', 'city']), NULL, NULL, NULL
