-- uses: feed_rows
WITH arrivals AS (
    SELECT *, row(price, quantity, discount) AS amounts FROM feed_rows
    QUALIFY row_number() OVER (PARTITION BY feed, transaction_id ORDER BY received_at, row_no) = 1
)
SELECT transaction_id, a.row_no AS row_no1, b.row_no AS row_no2,
       date_sub('second', a.received_at, b.received_at) AS lag_seconds,
       a.amounts IS NOT DISTINCT FROM b.amounts AS amounts_agree
FROM arrivals a JOIN arrivals b USING (transaction_id) WHERE a.feed = 1 AND b.feed = 2
