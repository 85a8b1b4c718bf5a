-- uses: invalid_field_counts
SELECT invalid_date_count FROM invalid_field_counts
