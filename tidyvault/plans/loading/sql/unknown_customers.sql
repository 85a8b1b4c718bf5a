-- uses: accepted_records
SELECT * FROM accepted_records ANTI JOIN clean_customers USING (email)
