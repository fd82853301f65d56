-- uses: feed_rows, spellings
SELECT feed, row_no, r.product_id, p.product_id IS NOT NULL AS listed,
       n.as_name AS product_name_trans, c.as_category AS category_trans,
       p.product_name AS product_name_prod, p.category AS category_prod,
       coalesce(p.product_name, n.as_name) AS product_name_standardized
FROM feed_rows r
LEFT JOIN product_details p ON p.product_id = r.product_id
LEFT JOIN spellings n ON n.raw = r.product_name
LEFT JOIN spellings c ON c.raw = r.category
