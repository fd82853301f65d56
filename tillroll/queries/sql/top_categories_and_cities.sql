-- uses: label_totals
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY t.revenue DESC, label)::INT AS rank,
       label, revenue::DOUBLE AS revenue
FROM label_totals t WHERE dimension IN ('category', 'city') QUALIFY rank <= 3
