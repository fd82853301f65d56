-- uses: feed_rows
WITH versions AS (
    SELECT DISTINCT transaction_id,
           COLUMNS(* EXCLUDE (transaction_id, feed, row_no, received_at, order_note))::VARCHAR
    FROM feed_rows
),
conflicts AS (
    SELECT transaction_id, column_name
    FROM versions
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE transaction_id)))
    GROUP BY ALL HAVING count(DISTINCT [cell]) > 1
)
SELECT transaction_id, count(*) AS copies, count(DISTINCT feed)::INT AS feeds,
       (SELECT count(*) FROM versions v WHERE v.transaction_id = r.transaction_id) AS versions,
       (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '')
        FROM conflicts c WHERE c.transaction_id = r.transaction_id) AS conflicting_columns
FROM feed_rows r GROUP BY transaction_id HAVING copies > 1
