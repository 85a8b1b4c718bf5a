SELECT row_number() OVER (ORDER BY alert_id DESC) AS list_no, * FROM backup_alerts ORDER BY list_no
