-- uses: judged_records
SELECT * EXCLUDE (reject_reason) FROM judged_records WHERE reject_reason IS NULL
