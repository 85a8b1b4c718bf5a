-- uses: missing_field_flags, email_shape_flags, phone_digit_flags, phone_length_flags
-- uses: birth_date_flags, duplicate_flags
WITH broken AS (
    SELECT list_where(
        ['FIRST_NAME_MISSING', 'EMAIL_MISSING', 'EMAIL_INVALID', 'PHONE_MISSING',
         'PHONE_NOT_NUMERIC', 'PHONE_BAD_LENGTH', 'BIRTH_DATE_INVALID', 'EMAIL_DUPLICATE'],
        [first_name_missing, email_missing, email_invalid, phone_missing,
         phone_not_numeric, phone_bad_length, birth_date_invalid, is_duplicate]) AS codes
    FROM missing_field_flags
    NATURAL JOIN email_shape_flags NATURAL JOIN phone_digit_flags NATURAL JOIN phone_length_flags
    NATURAL JOIN birth_date_flags NATURAL JOIN duplicate_flags
)
SELECT coalesce(array_to_string(codes, ','), '') AS broken_rules, len(codes)::INTEGER AS rule_count,
       count(*) AS row_count
FROM broken
GROUP BY codes
