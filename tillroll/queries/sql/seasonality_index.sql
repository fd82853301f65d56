-- uses: sales
WITH dated AS (
    SELECT category_prod AS category, transaction_date::DATE AS sale_day, quantity,
           unnest(['month', 'weekday']) AS period_type,
           unnest([month(transaction_date), isodow(transaction_date)])::INT AS period
    FROM sales WHERE transaction_date IS NOT NULL
),
periods AS (
    SELECT period_type, period, count(DISTINCT sale_day) AS trading_days FROM dated GROUP BY ALL
),
categories AS (
    SELECT category, period_type,
           sum(quantity) / (SELECT count(DISTINCT sale_day) FROM dated) AS per_day
    FROM dated WHERE category IS NOT NULL GROUP BY category, period_type
),
sold AS (SELECT category, period_type, period, sum(quantity) AS units FROM dated GROUP BY ALL)
SELECT category, period_type, period, trading_days, coalesce(units, 0)::BIGINT AS quantity,
       quantity / trading_days / per_day AS seasonal_index
FROM categories
JOIN periods USING (period_type)
LEFT JOIN sold USING (category, period_type, period)
