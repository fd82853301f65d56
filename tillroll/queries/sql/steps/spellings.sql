-- Each raw text with its standard form as a label, as a category and as a product name.
-- uses: feed_rows
WITH texts AS (
    SELECT unnest([category, city, payment_method, payment_status, product_name]) AS raw
    FROM feed_rows
    UNION
    SELECT unnest([category, product_name]) FROM product_details
),
stripped AS (
    SELECT raw, regexp_replace(raw, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare,
           regexp_replace(lower(bare), '[-_\s\v\x85\pZ]+', ' ', 'g') AS spaced
    FROM texts WHERE raw IS NOT NULL
),
titled AS (
    SELECT raw, bare, list_transform([bare, spaced], lambda words: coalesce(array_to_string(
               list_transform(regexp_extract_all(words, '[\p{Lu}\p{Ll}]+|[^\p{Lu}\p{Ll}]+'),
                              lambda run: upper(run[1]) || lower(run[2:])), ''), '')) AS forms
    FROM stripped
)
SELECT raw, forms[1] AS as_label, forms[2] AS as_name,
       CASE WHEN upper(bare) IN ('ELEC', 'ELECTRONICS') THEN 'Electronics'
            WHEN upper(bare) IN ('FURN', 'FURNITURE') THEN 'Furniture'
            WHEN upper(bare) IN ('CLOTH', 'CLOTHING') THEN 'Clothing'
            WHEN upper(bare) IN ('HOME', 'HOME APPLIANCES') THEN 'Home Appliances'
            ELSE upper(bare) END AS as_category
FROM titled
