-- uses: clean_after_load
SELECT city, count(*) AS customer_count FROM clean_after_load GROUP BY ALL
ORDER BY customer_count DESC, city NULLS FIRST
