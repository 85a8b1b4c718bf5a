-- uses: invalid_field_counts
SELECT invalid_email_count FROM invalid_field_counts
