-- The catalogue with each product's cost ratio.
SELECT product_id, product_name AS product_name_prod, category AS category_prod,
       CASE category WHEN 'Electronics' THEN 0.80 WHEN 'Furniture' THEN 0.60
                     WHEN 'Clothing' THEN 0.50 WHEN 'Home Appliances' THEN 0.70 END AS listed_ratio
FROM product_details
