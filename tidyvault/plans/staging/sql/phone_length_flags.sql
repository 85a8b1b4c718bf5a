-- uses: prefixed_phones
SELECT raw_id, phone <> '' AND length(phone) <> 11 AS phone_bad_length FROM prefixed_phones
