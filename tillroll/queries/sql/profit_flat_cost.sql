-- uses: sales
WITH flat AS (SELECT *, gross * 0.40 AS cost, revenue - cost AS gain FROM sales)
SELECT transaction_id, revenue::DOUBLE AS revenue, cost::DOUBLE AS total_cost,
       gain::DOUBLE AS profit,
       CASE WHEN f.revenue > 0 THEN 100 * gain::DOUBLE / f.revenue::DOUBLE ELSE 0 END
           AS profit_margin_pct,
       (gain - f.profit)::DOUBLE AS profit_change
FROM flat f
