-- The catalogue after its updates.
WITH latest AS (
    SELECT product_id, product_name, category, price, update_no FROM product_updates
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, update_no DESC) = 1
)
SELECT * FROM latest
UNION ALL BY NAME
SELECT * FROM product_details ANTI JOIN latest USING (product_id)
