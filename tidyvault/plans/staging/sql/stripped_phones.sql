SELECT raw_id, regexp_replace(coalesce(phone, ''), '[ ().-]', '', 'g') AS phone FROM raw_customers
