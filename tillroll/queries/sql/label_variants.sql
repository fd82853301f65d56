-- uses: feed_rows, spellings
WITH counted AS (
    SELECT column_name, raw AS raw_value,
           if(column_name = 'category', as_category, as_label) AS standard_value,
           count(*) AS row_count
    FROM (UNPIVOT feed_rows ON category, city, payment_method, payment_status
          INTO NAME column_name VALUE raw)
    JOIN spellings USING (raw) GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY column_name, standard_value) AS variants FROM counted
