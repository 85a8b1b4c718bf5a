-- uses: customer_load_rejects
SELECT row_number() OVER (ORDER BY reject_id) AS list_no, *
FROM customer_load_rejects ORDER BY list_no
