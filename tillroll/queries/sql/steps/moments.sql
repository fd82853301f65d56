-- Each readable date text with its timestamp: one that prints back as the very same text.
-- uses: feed_rows
WITH attempts AS (
    SELECT DISTINCT transaction_date, try_strptime(
        transaction_date, ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y', '%m-%d-%Y', '%Y-%m-%d']) AS moment
    FROM feed_rows
)
SELECT * FROM attempts
WHERE year(moment) BETWEEN 1 AND 9999
  AND transaction_date IN (strftime(moment, '%Y-%m-%d %H:%M:%S'), strftime(moment, '%Y-%m-%d'),
                           strftime(moment, '%d/%m/%Y'), strftime(moment, '%m-%d-%Y'))
