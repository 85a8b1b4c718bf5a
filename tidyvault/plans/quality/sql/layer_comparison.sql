-- uses: layer_summary
SELECT unnest(['raw', 'clean', 'reject']) AS layer,
       unnest([raw_count, clean_count, reject_count]) AS row_count
FROM layer_summary
