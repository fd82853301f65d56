-- uses: feed_rows, price_candidates
WITH sides AS (
    SELECT feed, transaction_id, row(product_id, filled, quantity, discount) AS amounts,
           filled::DECIMAL(20, 4) * quantity - discount AS net, if(net < 0, 0, net) AS revenue
    FROM feed_rows JOIN price_candidates USING (feed, row_no)
    WHERE quantity > 0
    QUALIFY row_number() OVER (PARTITION BY feed, transaction_id ORDER BY row_no) = 1
)
SELECT transaction_id,
       CASE WHEN b.feed IS NULL THEN 'only_feed1' WHEN a.feed IS NULL THEN 'only_feed2'
            WHEN a.amounts IS DISTINCT FROM b.amounts THEN 'differ' ELSE 'agree' END AS status,
       a.revenue::DOUBLE AS revenue1, b.revenue::DOUBLE AS revenue2,
       (b.revenue - a.revenue)::DOUBLE AS revenue_gap
FROM (SELECT * FROM sides WHERE feed = 1) a
FULL JOIN (SELECT * FROM sides WHERE feed = 2) b USING (transaction_id)
