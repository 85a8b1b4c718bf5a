WITH staged AS (
    SELECT customer_id, c AS stored, birth_date,
           nullif(trim(first_name, ' '), '') AS first_name,
           coalesce(nullif(trim(last_name, ' '), ''), 'Unknown') AS last_name,
           lower(replace(nullif(trim(email, ' '), ''), 'İ', 'i')) AS email,
           regexp_replace(regexp_replace(phone, '[ ().-]', '', 'g'), '^(\d{10})$', '0\1') AS phone,
           coalesce(known.name, trim(city, ' ')) AS city
    FROM clean_customers c
    LEFT JOIN (VALUES ('Ankara'), ('İstanbul'), ('İzmir'), ('Bursa'),
                      ('Antalya'), ('Adana'), ('Konya'), ('Mersin')) AS known(name)
           ON lower(translate(known.name, 'İı', 'ii'))
               = lower(translate(trim(city, ' '), 'İı', 'ii'))
), judged AS (
    SELECT customer_id,
           CASE WHEN first_name IS NULL THEN 'FIRST_NAME_MISSING'
                WHEN email IS NULL THEN 'EMAIL_MISSING'
                WHEN NOT regexp_full_match(email, '(?s).+@.+\..+') THEN 'EMAIL_INVALID'
                WHEN phone = '' THEN 'PHONE_MISSING'
                WHEN regexp_matches(phone, '\D') THEN 'PHONE_NOT_NUMERIC'
                WHEN length(phone) <> 11 THEN 'PHONE_BAD_LENGTH'
                WHEN birth_date IS NULL THEN 'BIRTH_DATE_INVALID'
                WHEN count(*) OVER (PARTITION BY email) > 1 THEN 'EMAIL_DUPLICATE'
           END AS reject_reason,
           concat_ws(',', if(first_name IS DISTINCT FROM stored.first_name, 'first_name', NULL),
                          if(last_name IS DISTINCT FROM stored.last_name, 'last_name', NULL),
                          if(email IS DISTINCT FROM stored.email, 'email', NULL),
                          if(phone IS DISTINCT FROM stored.phone, 'phone', NULL),
                          if(city IS DISTINCT FROM stored.city, 'city', NULL)) AS changed_columns
    FROM staged
)
SELECT * FROM judged WHERE reject_reason IS NOT NULL OR changed_columns <> ''
