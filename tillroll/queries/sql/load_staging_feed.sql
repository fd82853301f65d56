-- uses: typed_staging
WITH raw_cells AS (
    UNPIVOT retail_staging ON transaction_id, customer_id, product_id, quantity, price, discount
    INTO NAME column_name VALUE cell
),
converted_cells AS (
    UNPIVOT (SELECT row_no, COLUMNS(* EXCLUDE row_no)::VARCHAR FROM typed_staging)
    ON COLUMNS(* EXCLUDE row_no) INTO NAME column_name VALUE cell
),
failures AS (
    SELECT row_no, string_agg(column_name, ',' ORDER BY column_name) AS failed
    FROM raw_cells ANTI JOIN converted_cells USING (row_no, column_name)
    WHERE NOT regexp_full_match(cell, '[\s\v]*') GROUP BY row_no
)
SELECT t.*, coalesce(failed, '') AS failed_columns, transaction_id IS NOT NULL AS accepted
FROM typed_staging t LEFT JOIN failures USING (row_no)
