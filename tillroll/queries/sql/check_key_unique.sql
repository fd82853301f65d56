SELECT table_name, product_id, count(*) AS copies,
       count(DISTINCT row(product_name, category, price)) AS versions
FROM (SELECT 'product_details' AS table_name, * FROM product_details
      UNION ALL BY NAME
      SELECT 'product_updates' AS table_name, * FROM product_updates)
GROUP BY ALL HAVING copies > 1
