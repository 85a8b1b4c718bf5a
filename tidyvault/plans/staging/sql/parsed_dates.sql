-- uses: parse_birth_dates
SELECT raw_id, birth_date FROM parse_birth_dates
