-- uses: kept_rows, spellings
SELECT p.product_id, count(k.transaction_id) AS transactions,
       count(*) FILTER (kn.as_name != pn.as_name) AS name_mismatches,
       count(*) FILTER (kc.as_category != pc.as_category) AS category_mismatches,
       count(*) FILTER (k.price > p.price) AS price_above,
       count(*) FILTER (k.price < p.price) AS price_below
FROM product_details p
LEFT JOIN kept_rows k ON k.product_id = p.product_id
LEFT JOIN spellings kn ON kn.raw = k.product_name
LEFT JOIN spellings pn ON pn.raw = p.product_name
LEFT JOIN spellings kc ON kc.raw = k.category
LEFT JOIN spellings pc ON pc.raw = p.category
GROUP BY p.product_id
