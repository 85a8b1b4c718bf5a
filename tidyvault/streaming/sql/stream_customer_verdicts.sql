-- uses: judged_records
SELECT raw_id, email, reject_reason FROM judged_records
