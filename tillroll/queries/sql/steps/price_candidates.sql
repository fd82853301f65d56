-- For each feed row, the prices that it could take, in order of preference.
-- uses: feed_rows
WITH known AS (
    SELECT feed, row_no, r.category, r.price AS own, p.price AS listed,
           (coalesce(r.price, p.price) * 10000)::BIGINT AS units
    FROM feed_rows r LEFT JOIN product_details p USING (product_id)
)
SELECT feed, row_no, category, own, listed,
       (round(median(units) OVER (PARTITION BY category))::HUGEINT * 0.0001)::DECIMAL(14, 4)
           AS category_median,
       (round(median(units) OVER ())::HUGEINT * 0.0001)::DECIMAL(14, 4) AS overall_median,
       coalesce(own, listed, category_median, CASE WHEN category IS NULL THEN overall_median END)
           AS filled
FROM known
