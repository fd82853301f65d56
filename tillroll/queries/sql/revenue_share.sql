-- uses: label_totals
SELECT dimension, label, revenue::DOUBLE AS revenue,
       100 * t.revenue::DOUBLE / nullif(sum(t.revenue) OVER (PARTITION BY dimension), 0)::DOUBLE
           AS share_pct
FROM label_totals t WHERE dimension NOT IN ('', 'product')
