-- uses: validate_customers
WITH days AS (
    SELECT created_at::DATE AS received_on, code AS reject_reason, count(*) AS day_count,
           count(*) FILTER (v.reject_reason = code) AS reject_count
    FROM validate_customers v JOIN raw_customers USING (raw_id),
         unnest(['FIRST_NAME_MISSING', 'EMAIL_MISSING', 'EMAIL_INVALID', 'PHONE_MISSING',
                 'PHONE_NOT_NUMERIC', 'PHONE_BAD_LENGTH', 'BIRTH_DATE_INVALID', 'EMAIL_DUPLICATE'])
             AS codes(code)
    WHERE created_at IS NOT NULL
    GROUP BY 1, 2
), with_past AS (
    SELECT d.*, sum(p.reject_count) AS past_rejects, sum(p.day_count) AS past_rows
    FROM days d
    LEFT JOIN days p ON p.reject_reason = d.reject_reason
                    AND p.received_on BETWEEN d.received_on - 7 AND d.received_on - 1
    GROUP BY ALL
)
SELECT received_on, reject_reason, day_count, reject_count,
       reject_count / day_count AS reject_share,
       past_rejects / past_rows AS baseline_share,
       (reject_count >= 10 AND reject_count * past_rows > 2 * past_rejects * day_count) IS TRUE
           AS is_spike
FROM with_past
