-- uses: sales
WITH facts AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start, category_prod AS category,
           city, payment_method, customer_id, quantity, revenue, profit
    FROM sales
)
SELECT grouping(month_start, category, city, payment_method)::INT AS rolled_up,
       month_start, category, city, payment_method, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue, coalesce(sum(profit), 0)::DOUBLE AS profit
FROM facts
GROUP BY CUBE (month_start, category, city, payment_method)
HAVING rolled_up = 8 * (month_start IS NULL)::INT + 4 * (category IS NULL)::INT
                   + 2 * (city IS NULL)::INT + (payment_method IS NULL)::INT
