-- uses: rejected_originals
SELECT reject_reason, count(*) AS row_count FROM rejected_originals GROUP BY ALL
ORDER BY row_count DESC, reject_reason
