-- uses: sales, feed_rows, kept_rows, updated_products
WITH known AS (
    SELECT feed, row_no, r.category, p.product_name AS listed_name, p.category AS new_category,
           (coalesce(r.price, p.price) * 10000)::BIGINT AS units
    FROM feed_rows r LEFT JOIN updated_products p USING (product_id)
),
repriced AS (
    SELECT *, (round(coalesce(units, median(units) OVER (PARTITION BY category),
                              CASE WHEN category IS NULL THEN median(units) OVER () END)
               )::HUGEINT * 0.0001)::DECIMAL(14, 4) AS new_price
    FROM known
),
revalued AS (
    SELECT s.*, new_price, new_category, coalesce(listed_name, s.product_name) AS new_name,
           new_price::DECIMAL(20, 4) * s.quantity AS new_gross,
           CASE WHEN new_gross < s.discount THEN 0 ELSE new_gross - s.discount END AS new_net,
           new_gross * CASE new_category WHEN 'Electronics' THEN 0.80 WHEN 'Clothing' THEN 0.50
                                         WHEN 'Home Appliances' THEN 0.70 ELSE 0.60 END AS new_cost
    FROM sales s JOIN kept_rows USING (transaction_id) JOIN repriced USING (feed, row_no)
)
SELECT transaction_id, price AS old_price, new_price, product_name_standardized AS old_name,
       new_name, category_prod AS old_category, new_category, revenue::DOUBLE AS old_revenue,
       new_net::DOUBLE AS new_revenue, profit::DOUBLE AS old_profit,
       (new_net - new_cost)::DOUBLE AS new_profit
FROM revalued
WHERE row(old_price, old_name, old_category) IS DISTINCT FROM row(new_price, new_name, new_category)
