SELECT row_number() OVER (ORDER BY alert_id DESC) AS list_no, *
FROM backup_alerts WHERE status = 'ACTIVE'
ORDER BY list_no
