-- uses: prefixed_phones
SELECT raw_id, regexp_matches(phone, '\D') AS phone_not_numeric FROM prefixed_phones
