-- uses: clean_rows
SELECT * EXCLUDE received_at FROM clean_rows
