WITH staged AS (
    SELECT count(*) OVER (PARTITION BY batch_id, row_no) AS key_holders,
           nullif(trim(first_name, ' '), '') AS first_name,
           coalesce(nullif(trim(last_name, ' '), ''), 'Unknown') AS last_name,
           lower(replace(nullif(trim(email, ' '), ''), 'İ', 'i')) AS email,
           regexp_replace(coalesce(phone, ''), '[ ().-]', '', 'g') AS phone,
           trim(city, ' ') AS city
    FROM customer_batches
), counted AS (
    SELECT [
        ('PRIMARY_KEY', 'batch_id,row_no', count(*) FILTER (key_holders > 1)),
        ('NOT_NULL', 'first_name', count(*) - count(first_name)),
        ('NOT_NULL', 'last_name', count(*) - count(last_name)),
        ('NOT_NULL', 'email', count(*) - count(email)),
        ('NOT_NULL', 'phone', count(*) - count(phone)),
        ('UNIQUE', 'email', count(*) FILTER (
            email IN (SELECT email FROM clean_customers)
            OR email IN (SELECT email FROM staged GROUP BY email HAVING count(email) > 1))),
        ('WIDTH', 'first_name', count(*) FILTER (length(first_name) > 50)),
        ('WIDTH', 'last_name', count(*) FILTER (length(last_name) > 50)),
        ('WIDTH', 'email', count(*) FILTER (length(email) > 100)),
        ('WIDTH', 'phone', count(*) FILTER (length(phone) > 20)),
        ('WIDTH', 'city', count(*) FILTER (length(city) > 50))
    ]::STRUCT(constraint_type VARCHAR, column_name VARCHAR, violation_count BIGINT)[] AS counts
    FROM staged
)
SELECT unnest(counts, recursive := true) FROM counted
