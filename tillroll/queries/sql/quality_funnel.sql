-- uses: feed_rows, kept_rows
SELECT 'Rows Loaded' AS metric, count(*) AS value FROM feed_rows
UNION ALL
SELECT 'Missing Prices Filled', count(*) FROM feed_rows WHERE price IS NULL
UNION ALL
SELECT 'Invalid Quantities Removed', count(*) FROM feed_rows WHERE coalesce(quantity, 0) <= 0
UNION ALL
SELECT 'Duplicate Records Removed', count(*)
FROM feed_rows ANTI JOIN kept_rows USING (feed, row_no) WHERE quantity > 0
UNION ALL
SELECT 'Final Records Exported', count(*) FROM kept_rows
