-- DuckDB measures distance in bytes, so characters beyond ASCII are first swapped for capital
-- letters, which cannot otherwise occur in these lower-case names.
-- uses: feed_rows, spellings
WITH alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS wide
    FROM (SELECT unnest(regexp_extract_all(lower(as_name), '[^\x00-\x7F]')) AS letter
          FROM spellings)
),
names AS (
    SELECT raw, lower(trim(as_name, ' ')) AS name,
           translate(name, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS narrow
    FROM spellings, alphabet WHERE name != ''
),
orphans AS (
    SELECT name, narrow, count(*) AS row_count
    FROM feed_rows ANTI JOIN product_details USING (product_id) JOIN names ON raw = product_name
    GROUP BY ALL
),
known AS (SELECT product_id, narrow FROM product_details JOIN names ON raw = product_name)
SELECT name AS orphan_name, row_count, product_id, levenshtein(o.narrow, k.narrow)::INT AS distance
FROM orphans o LEFT JOIN known k ON CASE WHEN abs(length(o.narrow) - length(k.narrow)) <= 2
                                         THEN levenshtein(o.narrow, k.narrow) <= 2 END
QUALIFY row_number() OVER (PARTITION BY name ORDER BY distance, product_id) = 1
