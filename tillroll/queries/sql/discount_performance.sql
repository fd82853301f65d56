-- uses: sales
SELECT category_prod AS category,
       CASE WHEN s.discount <= 0 THEN 0 WHEN s.discount <= gross * 0.05 THEN 5
            WHEN s.discount <= gross * 0.20 THEN 20 WHEN s.discount <= gross * 0.50 THEN 50
       END AS up_to_pct,
       count(*) AS transactions, count(*) FILTER (s.profit < 0) AS losses,
       sum(s.discount)::DOUBLE AS discount, sum(s.revenue)::DOUBLE AS revenue,
       sum(s.profit)::DOUBLE AS profit
FROM sales s WHERE category_prod IS NOT NULL AND s.revenue IS NOT NULL GROUP BY ALL
