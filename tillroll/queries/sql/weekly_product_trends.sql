-- uses: sales
WITH weeks AS (
    SELECT product_id, date_trunc('week', transaction_date)::DATE AS week_start,
           sum(quantity)::BIGINT AS quantity, coalesce(sum(revenue), 0) AS earned
    FROM sales WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
)
SELECT w.product_id, w.week_start, w.quantity, w.earned::DOUBLE AS revenue,
       coalesce(sum(e.earned) FILTER (e.week_start = w.week_start - 7), 0)::DOUBLE
           AS previous_revenue,
       (sum(e.earned) FILTER (e.week_start >= w.week_start - 21))::DOUBLE AS revenue_4_weeks,
       sum(e.earned)::DOUBLE AS revenue_to_date
FROM weeks w JOIN weeks e ON e.product_id = w.product_id AND e.week_start <= w.week_start
GROUP BY ALL
