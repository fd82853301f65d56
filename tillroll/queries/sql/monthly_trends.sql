-- uses: sales
SELECT transaction_year, transaction_month, count(DISTINCT transaction_id) AS transactions,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue, coalesce(sum(profit), 0)::DOUBLE AS profit
FROM sales WHERE transaction_date IS NOT NULL GROUP BY ALL
