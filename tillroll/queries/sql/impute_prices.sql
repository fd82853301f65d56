-- uses: price_candidates
SELECT feed, row_no, filled AS price,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN listed IS NOT NULL THEN 'catalog'
            WHEN category_median IS NOT NULL THEN 'category'
            WHEN filled IS NOT NULL THEN 'global' ELSE 'none' END AS price_source
FROM price_candidates
