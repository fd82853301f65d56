-- uses: label_totals
SELECT label AS city, transactions, revenue::DOUBLE AS revenue, profit::DOUBLE AS profit
FROM label_totals WHERE dimension = 'city'
