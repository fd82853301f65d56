-- uses: basket_items
WITH RECURSIVE bounds AS (
    SELECT max(basket) AS n, greatest(3, ceil(n / 10000)) AS needed FROM basket_items
),
product_sets AS (
    SELECT [product_id] AS products, list(basket) AS holders FROM basket_items GROUP BY product_id
    UNION ALL
    SELECT list_append(products, product_id), list(basket)
    FROM (SELECT products, unnest(holders) AS basket FROM product_sets)
    JOIN basket_items USING (basket)
    WHERE product_id > products[-1]
    GROUP BY products, product_id HAVING count(*) >= (SELECT needed FROM bounds)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       len(holders) AS baskets, len(holders) / (SELECT n FROM bounds) AS support
FROM product_sets WHERE len(products) > 1
