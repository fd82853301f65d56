-- uses: feed_rows, costed_products
WITH amounts AS (
    SELECT feed, row_no, discount, price::DECIMAL(20, 4) * quantity AS gross,
           CASE WHEN gross < discount THEN 0 ELSE gross - discount END AS net,
           coalesce(listed_ratio, 0.60) AS ratio, gross * ratio AS cost
    FROM feed_rows LEFT JOIN costed_products USING (product_id)
)
SELECT feed, row_no, net::DOUBLE AS revenue, ratio::DOUBLE AS cost_ratio,
       cost::DOUBLE AS total_cost, (net - cost)::DOUBLE AS profit,
       CASE WHEN net > 0 THEN 100 * profit / revenue ELSE 0 END AS profit_margin_pct,
       CASE WHEN gross > 0 THEN discount::DOUBLE / gross::DOUBLE ELSE 0 END AS discount_rate
FROM amounts
