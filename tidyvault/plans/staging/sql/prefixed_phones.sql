-- uses: stripped_phones
SELECT raw_id, if(regexp_full_match(s.phone, '\d{10}'), '0' || s.phone, s.phone) AS phone,
       regexp_full_match(s.phone, '\d{10}') AS phone_prefixed
FROM stripped_phones s
