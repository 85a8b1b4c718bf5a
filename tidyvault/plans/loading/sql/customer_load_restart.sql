-- uses: clean_after_load
SELECT * FROM clean_after_load
