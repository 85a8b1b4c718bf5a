SELECT row_number() OVER (ORDER BY log_id DESC) AS list_no, * FROM backup_log ORDER BY list_no
