SELECT row_number() OVER (ORDER BY log_id) AS list_no, * FROM etl_log ORDER BY list_no
