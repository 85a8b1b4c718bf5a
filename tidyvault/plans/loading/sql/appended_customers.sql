-- uses: unknown_customers
-- The time of the append is left out.
SELECT (SELECT coalesce(max(customer_id), 0) FROM clean_customers)
           + row_number() OVER (ORDER BY raw_id) AS customer_id,
       * EXCLUDE (raw_id), raw_id AS source_raw_id
FROM unknown_customers
