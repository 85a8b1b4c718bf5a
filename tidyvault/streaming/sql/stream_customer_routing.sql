-- uses: judged_records, rejected_originals
SELECT raw_id, 'rejected' AS sink, * EXCLUDE (raw_id)
FROM rejected_originals WHERE reject_reason <> 'EMAIL_DUPLICATE'
UNION ALL
SELECT raw_id, 'accepted', first_name, last_name, email, phone, birth_date::VARCHAR, city, NULL
FROM judged_records WHERE coalesce(reject_reason, 'EMAIL_DUPLICATE') = 'EMAIL_DUPLICATE'
