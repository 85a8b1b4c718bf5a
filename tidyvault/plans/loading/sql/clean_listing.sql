SELECT row_number() OVER (ORDER BY customer_id) AS list_no, * FROM clean_customers ORDER BY list_no
