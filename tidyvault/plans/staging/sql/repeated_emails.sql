-- uses: stage_customers
SELECT email, count(*) AS row_count FROM stage_customers GROUP BY email HAVING count(email) > 1
