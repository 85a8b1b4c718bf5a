SELECT count(*) AS total_count, sum((status = 'SUCCEEDED')::INTEGER)::BIGINT AS succeeded_count,
       sum((status = 'FAILED')::INTEGER)::BIGINT AS failed_count
FROM backup_log
