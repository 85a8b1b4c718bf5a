-- uses: accepted_records, appended_customers
-- Creation times are left out.
WITH updated AS (
    SELECT c.customer_id, a.* EXCLUDE (raw_id), a.raw_id AS source_raw_id
    FROM accepted_records a JOIN clean_customers c ON c.email = a.email
    WHERE (a.first_name, a.last_name, a.phone, a.birth_date, a.city)
          IS DISTINCT FROM (c.first_name, c.last_name, c.phone, c.birth_date, c.city)
)
SELECT *, 'UPDATED' AS merge_action FROM updated
UNION ALL
SELECT *, 'INSERTED' FROM appended_customers
UNION ALL
SELECT * EXCLUDE (created_at), 'UNCHANGED'
FROM clean_customers ANTI JOIN updated USING (customer_id)
