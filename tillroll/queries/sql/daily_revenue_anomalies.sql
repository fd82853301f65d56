-- uses: sales
WITH days AS (
    SELECT city, transaction_date::DATE AS sale_day, coalesce(sum(revenue), 0) AS earned
    FROM sales WHERE city IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
)
SELECT d.city, d.sale_day, d.earned::DOUBLE AS revenue, count(b.earned)::INT AS baseline_days,
       sum(b.earned)::DOUBLE / baseline_days AS baseline_mean,
       CASE WHEN baseline_days >= 14 AND count(DISTINCT b.earned) > 1
            THEN (revenue - baseline_mean) / stddev_samp(b.earned ORDER BY b.sale_day)
       END AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM days d
LEFT JOIN days b ON b.city = d.city AND b.sale_day BETWEEN d.sale_day - 28 AND d.sale_day - 1
GROUP BY d.city, d.sale_day, d.earned
