-- uses: rejected_originals
-- The time of the load is left out.
SELECT raw_id AS reject_id, * FROM rejected_originals ORDER BY reject_id
