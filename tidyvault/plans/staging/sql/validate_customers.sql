-- uses: judged_records
SELECT raw_id, reject_reason FROM judged_records
