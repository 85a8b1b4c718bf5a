-- uses: invalid_field_counts
SELECT invalid_phone_count FROM invalid_field_counts
