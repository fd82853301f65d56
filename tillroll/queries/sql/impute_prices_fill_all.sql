-- uses: price_candidates
SELECT feed, row_no, coalesce(listed, category_median, overall_median) AS price,
       CASE WHEN listed IS NOT NULL THEN 'catalog' WHEN category_median IS NOT NULL THEN 'category'
            WHEN overall_median IS NOT NULL THEN 'global' ELSE 'none' END AS price_source
FROM price_candidates WHERE own IS NULL
