-- uses: label_totals
SELECT label AS category, transactions, revenue::DOUBLE AS revenue, profit::DOUBLE AS profit,
       quantity, avg_price::DOUBLE AS avg_price
FROM label_totals WHERE dimension = 'category'
