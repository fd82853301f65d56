-- The curated rows as they are when no median is used to fill a price.
-- uses: sales, kept_rows, price_candidates
SELECT s.* REPLACE (if(priced, s.price, NULL) AS price, if(priced, gross, NULL) AS gross,
                    if(priced, revenue, NULL) AS revenue, if(priced, profit, NULL) AS profit,
                    if(priced, total_cost, NULL) AS total_cost)
FROM sales s JOIN (
    SELECT transaction_id, coalesce(own, listed) IS NOT NULL AS priced
    FROM kept_rows JOIN price_candidates USING (feed, row_no)
) USING (transaction_id)
