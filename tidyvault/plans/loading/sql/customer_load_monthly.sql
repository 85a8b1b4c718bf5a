-- uses: monthly_verdicts
SELECT row_number() OVER (ORDER BY min(month_no), raw_id) AS customer_id,
       first_name, last_name, email, phone, birth_date, city, raw_id AS source_raw_id,
       min(month_no) AS run_no, max(month_no) < 3 AS now_rejected
FROM monthly_verdicts
WHERE is_valid
GROUP BY raw_id, first_name, last_name, email, phone, birth_date, city
