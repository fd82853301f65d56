-- uses: typed_staging
WITH dated AS (
    SELECT *, try_strptime(transaction_date,
                           ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y', '%m-%d-%Y', '%Y-%m-%d']) AS moment,
           CASE WHEN year(moment) BETWEEN 1 AND 9999 AND transaction_date IN (
                    strftime(moment, '%Y-%m-%d %H:%M:%S'), strftime(moment, '%Y-%m-%d'),
                    strftime(moment, '%d/%m/%Y'), strftime(moment, '%m-%d-%Y'))
                THEN 1 END AS readable_date
    FROM typed_staging
),
cells AS (
    SELECT row_no,
           unnest(['transaction_id', 'customer_id', 'product_id', 'quantity', 'price', 'discount',
                   'transaction_date']) AS column_name,
           regexp_full_match(concat(unnest([s.transaction_id, s.customer_id, s.product_id,
               s.quantity, s.price, s.discount, s.transaction_date])), '[\s\v]*') AS blank,
           unnest([t.transaction_id, t.customer_id, t.product_id, t.quantity, t.price, t.discount,
                   readable_date]) IS NOT NULL AS valid
    FROM retail_staging s JOIN dated t USING (row_no)
)
SELECT column_name, count(*) FILTER (blank) AS blank_values,
       count(*) FILTER (valid) AS valid_values,
       count(*) FILTER (NOT blank AND NOT valid) AS failed_values,
       min(row_no) FILTER (NOT blank AND NOT valid) AS first_failed_row
FROM cells GROUP BY column_name
