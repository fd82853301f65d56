-- uses: feed_rows, moments
SELECT feed, row_no, moment AS transaction_date, year(moment)::INT AS transaction_year,
       month(moment)::INT AS transaction_month, week(moment)::INT AS transaction_week,
       dayname(moment) AS day_of_week
FROM feed_rows LEFT JOIN moments USING (transaction_date)
