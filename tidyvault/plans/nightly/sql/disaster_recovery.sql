-- uses: monthly_verdicts
-- The time of each load is left out.
SELECT * EXCLUDE (created_at), 'FULL' AS recovered_from FROM clean_customers
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM clean_customers)
           + row_number() OVER (ORDER BY min(month_no), raw_id),
       first_name, last_name, email, phone, birth_date, city, raw_id,
       ['FULL', 'DIFFERENTIAL', 'REPLAY'][min(month_no)]
FROM monthly_verdicts ANTI JOIN clean_customers USING (email)
WHERE is_valid
GROUP BY raw_id, first_name, last_name, email, phone, birth_date, city
