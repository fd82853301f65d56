-- The sixteen KPIs, with their places in the KPI document.
-- uses: label_totals
WITH definitions (kpi_position, kpi, dimension, measure) AS (VALUES
    (1, 'Total Revenue', '', 'revenue'),
    (2, 'Total Transactions', '', 'transactions'),
    (3, 'Total Quantity Sold', '', 'quantity'),
    (4, 'Average Order Value', '', 'order_value'),
    (5, 'Total Discount Given', '', 'discount'),
    (6, 'Total Profit', '', 'profit'),
    (7, 'Top Products by Revenue', 'product', 'revenue'),
    (8, 'Best Selling Products by Quantity', 'product', 'quantity'),
    (9, 'Most Profitable Products', 'product', 'profit'),
    (10, 'Revenue by Category', 'category', 'revenue'),
    (11, 'Transactions by Category', 'category', 'transactions'),
    (12, 'Avg Price by Category', 'category', 'avg_price'),
    (13, 'Revenue by City', 'city', 'revenue'),
    (14, 'Transactions by City', 'city', 'transactions'),
    (15, 'Revenue by Payment Method', 'payment_method', 'revenue'),
    (16, 'Revenue by Payment Status', 'payment_status', 'revenue')
),
measured AS (
    SELECT *, CASE measure WHEN 'revenue' THEN revenue WHEN 'profit' THEN profit
                           WHEN 'discount' THEN discount WHEN 'quantity' THEN quantity
                           WHEN 'transactions' THEN transactions
                           WHEN 'avg_price' THEN avg_price END AS exact
    FROM definitions JOIN label_totals USING (dimension)
)
SELECT kpi_position, kpi, measure, label,
       CASE WHEN measure = 'order_value' THEN revenue::DOUBLE / nullif(transactions, 0)
            WHEN dimension = 'product' THEN round_even(exact, 2)::DOUBLE
            ELSE exact::DOUBLE END AS value,
       CASE WHEN dimension = 'product'
            THEN row_number() OVER (PARTITION BY kpi ORDER BY exact DESC, label) END::INT AS rank
FROM measured
QUALIFY coalesce(rank, 1) <= 10
