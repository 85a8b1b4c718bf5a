-- uses: parse_birth_dates, prefixed_phones
SELECT raw_id,
       nullif(trim(r.first_name, ' '), '') AS first_name,
       coalesce(nullif(trim(r.last_name, ' '), ''), 'Unknown') AS last_name,
       lower(replace(nullif(trim(r.email, ' '), ''), 'İ', 'i')) AS email,
       p.phone,
       b.birth_date,
       coalesce(known.city, trim(r.city, ' ')) AS city
FROM raw_customers r
JOIN prefixed_phones p USING (raw_id)
JOIN parse_birth_dates b USING (raw_id)
LEFT JOIN (VALUES ('Ankara'), ('İstanbul'), ('İzmir'), ('Bursa'),
                  ('Antalya'), ('Adana'), ('Konya'), ('Mersin')) AS known(city)
       ON lower(translate(known.city, 'İı', 'ii')) = lower(translate(trim(r.city, ' '), 'İı', 'ii'))
