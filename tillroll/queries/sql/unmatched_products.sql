-- uses: sales
SELECT product_id,
       CASE WHEN product_id IS NULL THEN 'no_product_id'
            WHEN product_id IN (SELECT product_id FROM product_details) THEN 'listed_without_name'
            ELSE 'not_listed' END AS reason,
       count(*) AS transactions, sum(quantity)::BIGINT AS quantity,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM sales WHERE product_name_prod IS NULL GROUP BY product_id
