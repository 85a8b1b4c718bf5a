-- uses: parse_birth_dates
SELECT raw_id, birth_date IS NULL AS birth_date_invalid FROM parse_birth_dates
