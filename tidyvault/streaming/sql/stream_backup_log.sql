-- uses: backup_run_log
SELECT * FROM backup_run_log
