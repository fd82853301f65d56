-- The distinct products of each customer and day.
-- uses: kept_rows, moments
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, moment::DATE) AS basket, product_id
FROM kept_rows JOIN moments USING (transaction_date)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
