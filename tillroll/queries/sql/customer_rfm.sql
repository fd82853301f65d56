-- uses: sales
WITH customers AS (
    SELECT customer_id, (DATE '2022-01-01' - max(transaction_date)::DATE)::INT AS recency_days,
           count(*) AS frequency, coalesce(sum(revenue), 0) AS spent, count(*) OVER () AS n
    FROM sales WHERE customer_id IS NOT NULL AND transaction_date < DATE '2022-01-01'
    GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, spent::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INT AS m_score
FROM customers
