-- uses: feed_rows, moments
WITH flagged AS (
    SELECT *, 15 - list_count([transaction_id, customer_id, product_id, price, quantity, discount])
                 - list_count([customer_name, product_name, transaction_date, city, category,
                               payment_method, email, phone, payment_status]) AS null_cells
    FROM feed_rows LEFT JOIN moments USING (transaction_date)
)
SELECT feed, received_at::DATE AS received_day, count(*) AS rows_loaded,
       count(*) - count(price) AS missing_prices,
       count(*) FILTER (coalesce(quantity, 0) <= 0) AS invalid_quantities,
       count(*) - count(moment) AS unreadable_dates,
       100 * sum(null_cells) / (15 * count(*)) AS null_pct, null_pct > 25 AS alert
FROM flagged GROUP BY feed, received_day
