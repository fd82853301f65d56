-- uses: feed_rows, moments
WITH RECURSIVE sale_keys AS (
    SELECT DISTINCT transaction_id, customer_id, product_id, moment::DATE AS sale_day,
                    quantity, price
    FROM feed_rows LEFT JOIN moments USING (transaction_date) WHERE quantity > 0
),
links AS (
    SELECT DISTINCT a.transaction_id AS here, b.transaction_id AS there
    FROM sale_keys a JOIN sale_keys b USING (customer_id, product_id, sale_day, quantity, price)
),
reachable AS (
    SELECT transaction_id, transaction_id AS here FROM sale_keys
    UNION
    SELECT transaction_id, there FROM reachable JOIN links USING (here)
)
SELECT transaction_id, min(here) AS cluster_id, count(DISTINCT here) AS cluster_size
FROM reachable GROUP BY transaction_id
