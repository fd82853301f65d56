-- Exact sums per dimension and label, and overall under the dimension ''.
-- uses: sales
WITH labelled AS (
    SELECT *, unnest(['', 'product', 'category', 'city', 'payment_method', 'payment_status'])
                  AS dimension,
              unnest(['', product_name_standardized, category_prod, city, payment_method,
                      payment_status]) AS label
    FROM sales
)
SELECT dimension, label, count(*) AS transactions, sum(quantity)::BIGINT AS quantity,
       coalesce(sum(revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
       coalesce(sum(discount), 0) AS discount,
       round_even(avg(price)::DECIMAL(20, 9), 2) AS avg_price
FROM labelled WHERE label IS NOT NULL GROUP BY ALL
UNION ALL
SELECT '', '', 0, 0, 0, 0, 0, NULL WHERE NOT EXISTS (FROM sales)
