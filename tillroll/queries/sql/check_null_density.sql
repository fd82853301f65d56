-- uses: input_cells, feed_rows
WITH cells AS (
    SELECT (SELECT 16 * count(*) FROM feed_rows) AS total_cells, count(cell) AS filled
    FROM input_cells WHERE table_name != 'product_details'
)
SELECT total_cells, total_cells - filled AS null_cells,
       100 * null_cells / nullif(total_cells, 0) AS null_pct,
       coalesce(null_pct > 25, false) AS warning
FROM cells
