-- uses: sales
WITH floored AS (SELECT *, if(profit < 0, 0, profit) AS gain FROM sales)
SELECT transaction_id, revenue::DOUBLE AS revenue, total_cost::DOUBLE AS total_cost,
       gain::DOUBLE AS profit, (gain - f.profit)::DOUBLE AS hidden_loss,
       CASE WHEN f.revenue > 0 THEN 100 * gain::DOUBLE / f.revenue::DOUBLE ELSE 0 END
           AS profit_margin_pct
FROM floored f
