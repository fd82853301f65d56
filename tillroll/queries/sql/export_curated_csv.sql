-- uses: sales
SELECT transaction_id, customer_id, product_id, nullif(product_name, '') AS product_name_trans,
       price, quantity, transaction_date, nullif(city, '') AS city,
       nullif(category, '') AS category_trans, nullif(payment_method, '') AS payment_method,
       discount, nullif(payment_status, '') AS payment_status, customer_name_masked, email_masked,
       phone_masked, nullif(product_name_prod, '') AS product_name_prod,
       nullif(category_prod, '') AS category_prod,
       nullif(product_name_standardized, '') AS product_name_standardized,
       revenue::DOUBLE AS revenue, cost_ratio::DOUBLE AS cost_ratio,
       total_cost::DOUBLE AS total_cost, profit::DOUBLE AS profit,
       CASE WHEN s.revenue > 0 THEN 100 * s.profit::DOUBLE / s.revenue::DOUBLE ELSE 0 END
           AS profit_margin_pct,
       transaction_year, transaction_month, week(transaction_date)::INT AS transaction_week,
       dayname(transaction_date) AS day_of_week,
       CASE WHEN gross > 0 THEN discount::DOUBLE / gross::DOUBLE ELSE 0 END AS discount_rate,
       nullif(order_note, '') AS order_note
FROM sales s
