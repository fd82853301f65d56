-- uses: sales
SELECT payment_method, payment_status, count(*) AS transactions,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue, coalesce(sum(profit), 0)::DOUBLE AS profit
FROM sales GROUP BY ALL
