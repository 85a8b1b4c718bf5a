-- uses: judged_records
-- Which rows are valid in a load of the records received before February (1), before March (2)
-- and at any time (3).
SELECT month_no, j.* EXCLUDE (reject_reason),
       coalesce(reject_reason, 'EMAIL_DUPLICATE') = 'EMAIL_DUPLICATE'
           AND count(*) OVER (PARTITION BY month_no, j.email) = 1 AS is_valid
FROM judged_records j
JOIN raw_customers r USING (raw_id)
JOIN (VALUES (1, TIMESTAMP '2024-02-01'), (2, TIMESTAMP '2024-03-01'), (3, NULL))
    AS m(month_no, cut)
  ON cut IS NULL OR r.created_at < cut
