-- uses: sales
SELECT coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
       count(DISTINCT transaction_id) AS total_transactions,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       total_revenue / nullif(total_transactions, 0) AS average_order_value,
       coalesce(sum(discount), 0)::DOUBLE AS total_discount,
       coalesce(sum(profit), 0)::DOUBLE AS total_profit
FROM sales
