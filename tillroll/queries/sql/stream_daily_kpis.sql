-- uses: streamed_sales
SELECT transaction_date::DATE AS sale_day, count(*) AS transactions,
       sum(quantity)::BIGINT AS quantity, coalesce(sum(discount), 0)::DOUBLE AS discount,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue, coalesce(sum(profit), 0)::DOUBLE AS profit,
       coalesce(sum(s.revenue), 0)::DOUBLE / count(*) AS average_order_value
FROM streamed_sales s WHERE transaction_date IS NOT NULL GROUP BY sale_day
