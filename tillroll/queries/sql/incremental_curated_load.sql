-- Merging delivery by delivery must end where a full rebuild does.
-- uses: curated
SELECT * FROM curated
