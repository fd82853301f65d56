-- Equal values have equal masks, so the raw values stand in for them.
-- uses: feed_rows
WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, kind, detail
    FROM (UNPIVOT feed_rows ON email, phone INTO NAME kind VALUE detail)
    WHERE customer_id IS NOT NULL AND detail != ''
),
links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM contacts a JOIN contacts b USING (kind, detail)
),
reachable AS (
    SELECT customer_id, customer_id AS here FROM feed_rows WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, there FROM reachable JOIN links USING (here)
)
SELECT customer_id, min(here) AS cluster_id, count(DISTINCT here) AS cluster_size
FROM reachable GROUP BY customer_id
