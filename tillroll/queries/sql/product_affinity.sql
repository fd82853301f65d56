-- uses: basket_items
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets, max(basket) OVER () AS n
    FROM basket_items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       a.n * baskets_both / (baskets_a * baskets_b) AS lift,
       (a.n * baskets_both - baskets_a * baskets_b)
           / nullif(sqrt(baskets_a::DOUBLE * (a.n - baskets_a) * baskets_b * (a.n - baskets_b)), 0)
           AS correlation
FROM items a JOIN items b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b, a.n HAVING baskets_both >= 2
