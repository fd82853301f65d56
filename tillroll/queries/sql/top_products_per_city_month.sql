-- uses: sales
WITH sums AS (
    SELECT city, transaction_year, transaction_month, product_name_standardized AS product_name,
           coalesce(sum(revenue), 0) AS earned, sum(quantity)::BIGINT AS quantity
    FROM sales
    WHERE city IS NOT NULL AND transaction_date IS NOT NULL
      AND product_name_standardized IS NOT NULL
    GROUP BY ALL
)
SELECT city, transaction_year, transaction_month,
       row_number() OVER (PARTITION BY city, transaction_year, transaction_month
                          ORDER BY earned DESC, product_name)::INT AS rank,
       product_name, earned::DOUBLE AS revenue, quantity
FROM sums QUALIFY rank <= 10
