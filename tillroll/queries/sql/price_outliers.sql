-- uses: kept_rows
WITH priced AS (
    SELECT transaction_id, product_id, price, (price * 10000)::BIGINT AS units,
           median(units) OVER (PARTITION BY product_id) AS middle
    FROM kept_rows WHERE product_id IS NOT NULL AND price IS NOT NULL
)
SELECT transaction_id, product_id, price, middle / 10000 AS median_price,
       CASE WHEN units > 3 * middle THEN 'high' WHEN 3 * units < middle THEN 'low' END AS direction
FROM priced WHERE middle > 0 AND direction IS NOT NULL
