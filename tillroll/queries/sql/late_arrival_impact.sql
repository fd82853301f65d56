-- uses: sales
WITH flagged AS (
    SELECT *, date_trunc('month', received_at) > date_trunc('month', transaction_date) AS late
    FROM sales WHERE transaction_date IS NOT NULL
)
SELECT transaction_year, transaction_month, count(*) AS transactions,
       coalesce(sum(f.revenue), 0)::DOUBLE AS revenue, count(*) FILTER (late) AS late_transactions,
       coalesce(sum(f.revenue) FILTER (late), 0)::DOUBLE AS late_revenue
FROM flagged f GROUP BY ALL
